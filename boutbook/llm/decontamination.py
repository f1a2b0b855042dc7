"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each represented by its word shingles and their
offsets. A document span of the same length matches a window if enough of those shingles appear at
the same offsets. If t of n shingles are required, any n - t + 1 of them must include a matching
one, so only that many, the rarest in the corpus, are joined to the documents. Length and position
filters then prune most candidates, and the rest are verified word by word.

Thousands of items may share a template that many documents quote, so occurrences are never joined
directly to items. Instead, each window carries a digest of the set of items containing it
(``owners``), and item ids are resolved once for all documents that matched the same digests.

The benchmark is never broadcast. Only a bounded-size ``Sieve`` is, to prefilter a regular join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.stages import DOCUMENT_KEY, Sieve, select_keyed_texts, store
from boutbook.llm.words import ALPHANUMERIC_TABLE, WordBatch
from boutbook.operators.skew import skew_join

_PROBE_TYPE = (
    "struct<shingle: bigint, position: int, context_start: int, context: string>"
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Window size, shingle size and match threshold for contamination detection.

    A window has ``window_words`` words, or covers the whole item if the item is shorter or
    ``window_words`` is None. A match requires ``percent`` percent of the window's shingles at the
    same offsets; 100 requires the exact word sequence.
    """

    window_words: int | None = 10
    shingle_words: int = 4
    percent: int = 100

    def __post_init__(self):
        sizes = [
            size for size in (self.window_words, self.shingle_words) if size is not None
        ]
        if min(*sizes, self.percent) < 1 or self.percent > 100:
            raise ValueError("sizes must be positive, and percent between 1 and 100")


def _build_item_windows(benchmark: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return one row per item window with its ``words``, ``shingles`` and shingle ``width`` in words."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, size=1 << 18):
            words = WordBatch(batch["text"], ALPHANUMERIC_TABLE)
            lengths = np.minimum(words.counts, config.window_words or words.counts)
            for length in np.unique(lengths[lengths > 0]).tolist():
                width = min(length, config.shingle_words)
                window_counts = np.where(
                    lengths == length, words.counts - length + 1, 0
                )
                starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
                shingles = words.shingles(width)[
                    starts[:, None] + np.arange(length - width + 1)
                ]
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.text_of(starts)),
                        "passage": words.passages(starts, starts + length - 1),
                        "width": np.full(len(starts), width, np.int32),
                        "shingles": list(shingles),
                    }
                )

    id_type = dict(benchmark.dtypes)["item_id"]
    schema = f"item_id {id_type}, passage string, width int, shingles array<bigint>"
    return (
        benchmark.select("item_id", "text")
        .mapInArrow(extract_windows, schema)
        .selectExpr("item_id", "width", "shingles", "split(passage, ' +') AS words")
        .withColumn("window_id", F.expr("left(sha2(array_join(words, ' '), 256), 32)"))
    )


def _with_item_set_digest(item_windows: DataFrame) -> DataFrame:
    """Return distinct (``window_id``, ``item_id``) pairs with the item set digest as ``owners``."""
    window_items = item_windows.select("window_id", "item_id").distinct()
    hash_exprs = ", ".join(
        f"hex(bit_xor(xxhash64({seed}, item_id)))" for seed in (1, 2)
    )
    digests = window_items.groupBy("window_id").agg(
        F.expr(f"concat_ws(':', {hash_exprs}) AS owners")
    )
    return skew_join(window_items, digests, "window_id")


def _iter_candidate_shingles(
    words: WordBatch, widths: list[int], prefilter: Sieve
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the start word indices and hashes of shingles passing the prefilter."""
    for width in widths:
        shingles = words.shingles(width)
        starts = prefilter.passes(shingles)
        starts = starts[starts + width <= words.offsets[words.text_of(starts) + 1]]
        yield starts, shingles[starts]


def _count_corpus_shingles(
    docs: DataFrame, tokens: DataFrame, widths: list[int]
) -> DataFrame:
    """Count benchmark shingles in the corpus. May include a few prefilter false positives."""
    prefilter_bc = docs.sparkSession.sparkContext.broadcast(
        Sieve.of(tokens, F.col("shingle")).words
    )

    def count_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            words = WordBatch(batch["text"], ALPHANUMERIC_TABLE)
            for _, shingles in _iter_candidate_shingles(
                words, widths, Sieve(prefilter_bc.value)
            ):
                yield pa.record_batch(
                    list(np.unique_counts(shingles)), names=["shingle", "seen"]
                )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle bigint, seen bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("seen").alias("seen"))


def _select_prefix_tokens(tokens: DataFrame, shingle_counts: DataFrame) -> DataFrame:
    """Select each window's rarest tokens, at least one of which any match must contain.

    Tokens that never occur in the corpus are dropped after ranking.
    """
    by_frequency = Window.partitionBy("window_id").orderBy("seen", "shingle", "offset")
    ranked = skew_join(tokens, shingle_counts, "shingle", "left")
    ranked = ranked.withColumn("place", F.row_number().over(by_frequency))
    return ranked.filter("place <= spare + 1 AND seen > 0").select(
        "shingle", "window_id", "offset"
    )


def _extract_probes(
    docs: DataFrame, prefixes: DataFrame, widths: list[int], reach: int
) -> DataFrame:
    """Return each document's ``n_words`` and its candidate prefix tokens as ``probes``.

    Each probe includes up to ``reach`` words of context on either side.
    """
    prefilter_bc = docs.sparkSession.sparkContext.broadcast(
        Sieve.of(prefixes, F.col("shingle")).words
    )

    def build_probes(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            words = WordBatch(batch["text"], ALPHANUMERIC_TABLE)
            candidates = _iter_candidate_shingles(
                words, widths, Sieve(prefilter_bc.value)
            )
            starts, shingles = map(np.concatenate, zip(*candidates))
            order = np.argsort(starts)
            starts, doc_indices = starts[order], words.text_of(starts[order])
            doc_starts = words.offsets[doc_indices]
            doc_ends = words.offsets[doc_indices + 1]
            context_starts = np.maximum(starts - reach, doc_starts)
            contexts = words.passages(
                context_starts, np.minimum(starts + reach, doc_ends - 1)
            )
            fields = {
                "shingle": shingles[order],
                "position": (starts - doc_starts).astype(np.int32),
                "context_start": (context_starts - doc_starts).astype(np.int32),
                "context": pa.array(contexts, pa.string()),
            }
            probes = pa.record_batch(fields).to_struct_array()
            probes = arrays.to_lists(np.searchsorted(starts, words.offsets), probes)
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_counts.append_column("probes", probes)

    schema = f"doc_id bigint, text_hash int, row_key bigint, n_words bigint, probes array<{_PROBE_TYPE}>"
    keyed_docs = select_keyed_texts(docs).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    return keyed_docs.mapInArrow(build_probes, schema)


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return window matches: the document key, ``start`` and ``length`` in words, and ``owners``."""
    probes = doc_probes.selectExpr("row_key", "text_hash", "n_words", "inline(probes)")
    span_words = (
        "slice(split(context, ' +'), greatest(start - context_start, 0) + 1, length)"
    )
    shingle_matches = "slice(stretch, i, width) = slice(words, i, width)"
    mismatch_count = (
        f"size(filter(sequence(1, length - width + 1), i -> NOT {shingle_matches}))"
    )
    return (
        skew_join(probes, prefixes, "shingle")
        .withColumns({"start": F.expr("position - offset"), "length": F.size("words")})
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .filter(f"exists(array({span_words}), stretch -> {mismatch_count} <= spare)")
        .select("row_key", "text_hash", "start", "length", "owners")
    )


def _aggregate_hits(occurrences: DataFrame) -> DataFrame:
    """Aggregate occurrences into ``n_hit``, ``spans`` and distinct ``owners`` per matched document."""
    hit_positions = (
        "flatten(transform(found, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    starts = "filter(hit, (p, i) -> NOT get(hit, i - 1) <=> p - 1)"
    inclusive_ends = "filter(hit, (p, i) -> NOT get(hit, i + 1) <=> p + 1)"
    spans = f"zip_with({starts}, {inclusive_ends}, (a, b) -> struct(a AS start, b + 1 AS end)) AS spans"
    return (
        occurrences.groupBy("row_key", "text_hash")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("found"),
            F.sort_array(F.collect_set("owners")).alias("owners"),
        )
        .withColumn("hit", F.expr(f"sort_array(array_distinct({hit_positions}))"))
        .selectExpr("row_key", "text_hash", "owners", "size(hit) AS n_hit", spans)
    )


def _with_item_ids(hits: DataFrame, window_items: DataFrame) -> DataFrame:
    """Replace ``owners`` in the materialized hits with ``item_ids``, resolved once per digest set."""
    hits = hits.withColumn("combination", F.expr("sha2(array_join(owners, ','), 256)"))
    matched_digests = hits.select(
        "combination", F.explode("owners").alias("owners")
    ).distinct()
    matched_items = skew_join(
        matched_digests, window_items.select("owners", "item_id").distinct(), "owners"
    )
    item_id_lists = matched_items.groupBy("combination").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )
    return skew_join(hits.drop("owners"), item_id_lists, "combination").drop(
        "combination"
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Compute each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Returns one
    row per row of ``docs``, with ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (number of words
    covered by a matched window), ``spans`` (their zero-based, end-exclusive position ranges),
    ``item_ids`` (ascending) and ``contaminated``.

    Null or empty documents and items have no words, and texts are never truncated. Rows with a null
    or duplicate id are each evaluated on their own text. An item with a null id produces hits but
    is omitted from ``item_ids``, and duplicate item ids are listed once. Other columns are ignored.
    An empty benchmark produces no hits, and an empty ``docs`` produces an empty result.
    """
    item_windows = store(_build_item_windows(benchmark, config))
    max_window_words, widths = item_windows.agg(
        F.max(F.size("words")), F.collect_set("width")
    ).first()
    widths = sorted(widths) or [1]
    max_mismatches = F.expr(f"int(size(shingles) * {100 - config.percent} DIV 100)")
    windows = (
        item_windows.drop("item_id")
        .dropDuplicates(["window_id"])
        .withColumn("spare", max_mismatches)
    )
    tokens = windows.selectExpr(
        "window_id", "spare", "posexplode(shingles) AS (offset, shingle)"
    )
    prefixes = _select_prefix_tokens(
        tokens, _count_corpus_shingles(docs, tokens, widths)
    )
    window_items = store(_with_item_set_digest(item_windows))
    windows_with_digest = windows.drop("shingles").join(
        window_items.drop("item_id").distinct(), "window_id"
    )
    prefixes = store(prefixes.join(windows_with_digest, "window_id"))
    doc_probes = store(
        _extract_probes(docs, prefixes, widths, reach=(max_window_words or 1) - 1)
    )

    hits = _with_item_ids(
        store(_aggregate_hits(_find_occurrences(doc_probes, prefixes))), window_items
    )
    return skew_join(
        doc_probes.drop("probes"), hits, ["row_key", "text_hash"], "left"
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )
