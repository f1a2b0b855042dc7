"""Pack documents into training sequences alongside their lexical neighbours.

Each document first fills as many whole windows as it can. The remainders are packed greedily: the
first unused document seeds the next window, and the unused documents with the highest BM25 score
for its terms are appended until the window is full. A document that overflows is split, and its
remaining tokens stay in the unused pool. As a result, only the final window has any padding.

The corpus is indexed once, in shards that are never reshuffled. Each round sends the next batch of
seeds to all shards, and every shard returns its top unused documents for each seed. Windows are
filled from these responses until a seed has so few unused matches left that a shard might hold a
better one it did not return. The result is identical to processing the seeds sequentially,
regardless of the number of shards and rounds.

Every seed is scored against every unused document, so the cost is quadratic in the corpus size.
Partition a very large corpus, for example by language and topic, and pack each part separately.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.lexical_index import (
    DOCUMENT_BITS,
    LAST_DOCUMENT,
    Bm25,
    Postings,
    ShardIndex,
)
from boutbook.llm.stages import store, store_bucketed, store_with_metrics
from boutbook.llm.tokens import TokenizedCorpus, tokenize
from boutbook.operators.numbering import number_sorted_rows
from boutbook.sources.buckets import MAX_BUCKETS, BucketSpec
from boutbook.tables import union_all

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_POSTING_COLUMNS = ("sizes", "holders", "impacts")
_REMAINING_DOCS_TYPE = "array<struct<number: bigint, remaining: bigint>>"
_SHARD_RESPONSE_SCHEMA = f"seeds {_REMAINING_DOCS_TYPE}, documents {_REMAINING_DOCS_TYPE}, matches binary, has_more boolean"
# A placement assigns ``length`` of a document's ``remaining`` tokens to a global ``position``.
_PLACEMENT_COLUMNS = ("number", "remaining", "length", "position", "seed", "seeds_seen")

_FIRST_SEEDS, _MAX_SEEDS = 2048, 16_384
_MIN_DEPTH, _MIN_SHARD_DOCUMENTS = 4, 512


@dataclass(frozen=True)
class RetrievalConfig:
    """BM25 parameters ``k1`` and ``b``, plus memory limits that do not affect the result.

    Each shard indexes up to about ``shard_documents`` documents and ``shard_tokens`` tokens, and
    each round returns about ``turn_matches`` matches.
    """

    k1: float = 1.2
    b: float = 0.75
    shard_documents: int = 4096
    shard_tokens: int = 1 << 23
    turn_matches: int = 6_000_000

    def __post_init__(self):
        if not 1 <= self.shard_documents <= LAST_DOCUMENT // 2:
            raise ValueError(f"a shard holds from 1 to {LAST_DOCUMENT // 2} documents")


def _fit_bm25(corpus: TokenizedCorpus, config: RetrievalConfig) -> Bm25:
    """Fit BM25 on corpus-wide statistics. Collects one row per vocabulary id to the driver."""
    dtype = corpus.dtype
    vocab_size = corpus.vocabulary

    def count_doc_freqs(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size)
        for batch in arrays.split_batches(batches, "ids"):
            postings = Postings(*arrays.from_binary(batch["ids"], dtype))
            counts += np.bincount(postings.terms, minlength=vocab_size)
        terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": terms, "docs": counts[terms]})

    partial_counts = corpus.rows.select("ids").mapInArrow(
        count_doc_freqs, "term bigint, docs double"
    )
    terms, totals = map(
        np.asarray, store(partial_counts.groupBy("term").sum("docs")).toArrow().columns
    )
    doc_freqs = np.zeros(vocab_size)
    doc_freqs[terms] = totals
    idf = np.log1p((corpus.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return Bm25(idf, corpus.tokens / max(corpus.documents, 1), config.k1, config.b)


def _search_shards(dtype: str, depth: int, batches: Batches) -> Batches:
    """Yield each shard's top matches for the seeds, along with the documents they reference."""
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        seeds = shard["seeds"].flatten()
        unused = shard["unused"].flatten()
        is_unused = np.isin(shard["numbers"].flatten(), unused.field("number"))
        index = ShardIndex.from_bytes(
            *(shard[name][0].as_buffer() for name in _POSTING_COLUMNS)
        )
        matches = index.search(
            *arrays.from_binary(seeds.field("terms"), dtype), is_unused, depth
        )
        doc_indices = ~matches & LAST_DOCUMENT
        is_matched = np.zeros(len(is_unused), bool)
        is_matched[doc_indices] = True
        # Remap the low bits to index only the documents included in the response.
        matches += np.cumsum(~is_matched)[doc_indices]
        seed_docs = (
            pa.RecordBatch.from_struct_array(seeds)
            .drop_columns("terms")
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                "seeds": arrays.to_lists([0, len(seeds)], seed_docs),
                "documents": arrays.to_lists(
                    [0, is_matched.sum()], unused.filter(is_matched[is_unused])
                ),
                "matches": [matches.tobytes()],
                "has_more": [len(unused) > depth],
            }
        )


def _fill_windows(position: int, window: int, batches: Batches) -> Batches:
    """Fill windows from ``position``, one seed at a time, while the shard responses suffice."""
    responses = pa.Table.from_batches(batches)
    doc_lists = [
        responses["seeds"][0].values,
        *(docs.values for docs in responses["documents"]),
    ]
    doc_numbers, remaining = map(np.asarray, pa.concat_arrays(doc_lists).flatten())
    doc_numbers, first_indices, inverse = np.unique(
        doc_numbers, return_index=True, return_inverse=True
    )
    seeds, remaining, num_docs = (
        inverse[: len(doc_lists[0])],
        remaining[first_indices],
        len(doc_numbers),
    )
    match_tables = [
        np.frombuffer(packed.as_buffer(), np.int64) for packed in responses["matches"]
    ]
    match_tables = [table.reshape(len(seeds), -1) for table in match_tables]
    widths = [table.shape[1] for table in match_tables]
    shard_offsets = np.repeat(
        arrays.counts_to_offsets(list(map(len, doc_lists)))[1:-1], widths
    )
    cutoff_indices = arrays.counts_to_offsets(widths)[:-1][
        np.asarray(responses["has_more"])
    ]

    def get_exact_neighbours(row: int) -> list[int]:
        """Return a seed's unused neighbours, best first, up to where a shard may have omitted one."""
        matches = np.concatenate([table[row] for table in match_tables])
        doc_indices = inverse[shard_offsets + (~matches & LAST_DOCUMENT)]
        sort_keys = doc_indices - (matches >> DOCUMENT_BITS) * num_docs
        is_eligible = (sort_keys <= sort_keys[cutoff_indices].min(initial=num_docs)) & (
            remaining[doc_indices] > 0
        )
        return (np.sort(sort_keys[is_eligible])[:window] % num_docs).tolist()

    placements = []
    for row, seed in enumerate(seeds):
        if not (remaining[seed] or position % window):
            continue
        window_end = position - position % window + window
        for doc_idx in (seed, *get_exact_neighbours(row)):
            if length := min(remaining[doc_idx], window_end - position):
                piece = (doc_numbers[doc_idx], remaining[doc_idx], length, position)
                placements.append((*piece, doc_numbers[seed], row + 1))
                remaining[doc_idx] -= length
                position += length
            if position == window_end:
                break
        if position < window_end:
            break
    yield pa.record_batch(
        list(np.array(placements, np.int64).T.copy()), _PLACEMENT_COLUMNS
    )


class _ShardedIndex:
    """An inverted index with one row per ``shard``, bucketed so that only requests are shuffled."""

    def __init__(self, corpus: TokenizedCorpus, config: RetrievalConfig):
        parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
        self._count = max(
            ceil(corpus.documents / config.shard_documents),
            ceil(corpus.tokens / config.shard_tokens),
            min(2 * parallelism, corpus.documents // _MIN_SHARD_DOCUMENTS + 1),
        )
        self._corpus, self._buckets = corpus, BucketSpec(
            ["shard"], min(self._count, MAX_BUCKETS)
        )
        self._shard = F.expr(f"int(pmod(xxhash64(number), {self._count}))")
        dtype = corpus.dtype
        bm25 = _fit_bm25(corpus, config)

        def build_shard_index(docs: pa.Table) -> pa.Table:
            docs = docs.sort_by("number")
            index = ShardIndex.of(
                Postings(*arrays.from_binary(docs["ids"], dtype)), bm25
            )
            posting_columns = {
                name: [getattr(index, name).tobytes()] for name in _POSTING_COLUMNS
            }
            shard_columns = {
                "shard": docs["shard"][:1],
                "numbers": [docs["number"].to_numpy()],
            }
            return pa.table(shard_columns | posting_columns)

        sharded_docs = self._buckets.align(
            corpus.rows.select(self._shard.alias("shard"), "number", "ids")
        )
        schema = "shard int, numbers array<bigint>, sizes binary, holders binary, impacts binary"
        index_df = sharded_docs.groupBy("shard").applyInArrow(build_shard_index, schema)
        self._rows = store_bucketed(index_df, self._buckets)

    def _queries(self, pool: DataFrame, num_seeds: int) -> DataFrame:
        """Replicate the pool's first ``num_seeds`` rows and their terms to each shard as ``seeds``."""
        dtype = self._corpus.dtype

        def extract_terms(batches: Batches) -> Batches:
            for batch in arrays.split_batches(batches, "ids"):
                postings = Postings(*arrays.from_binary(batch["ids"], dtype))
                terms = arrays.to_binary(postings.offsets, postings.terms)
                yield batch.drop_columns("ids").append_column("terms", terms)

        # Tokens are stored sorted by document number, so a range filter reads only a few files.
        bounds = (
            pool.orderBy("number")
            .limit(num_seeds)
            .agg(F.min("number"), F.max("number"))
            .first()
        )
        in_range = F.col("number").between(*bounds)
        seed_tokens = self._corpus.rows.filter(in_range).select("number", "ids")
        seeds = seed_tokens.join(F.broadcast(pool.filter(in_range)), "number")
        seeds = seeds.mapInArrow(
            extract_terms, "number bigint, remaining bigint, terms binary"
        )
        seed_batch = seeds.agg(F.expr("sort_array(collect_list(struct(*))) AS seeds"))
        return seed_batch.withColumn(
            "shard", F.expr(f"explode(sequence(0, {self._count - 1}))")
        )

    def search(self, pool: DataFrame, num_seeds: int, match_budget: int) -> DataFrame:
        """Query every shard with the first ``num_seeds`` of a stored pool of unused documents."""
        depth = max(match_budget // (num_seeds * self._count), _MIN_DEPTH)
        unused = self._buckets.align(
            pool.filter("remaining > 0").withColumn("shard", self._shard)
        )
        unused_agg = F.expr(
            "sort_array(collect_list(struct(number, remaining))) AS unused"
        )
        requests = self._rows.hint("merge").join(
            unused.groupBy("shard").agg(unused_agg), "shard"
        )
        requests = requests.join(
            self._buckets.align(self._queries(pool, num_seeds)).hint("merge"), "shard"
        )
        return requests.mapInArrow(
            partial(_search_shards, self._corpus.dtype, depth), _SHARD_RESPONSE_SCHEMA
        )

    def most_seeds(self, match_budget: int) -> int:
        """Return the maximum number of seeds per round for the given ``match_budget``."""
        return min(max(match_budget // (self._count * _MIN_DEPTH), 1), _MAX_SEEDS)


def _pack_single_document_windows(corpus: TokenizedCorpus, window: int) -> DataFrame:
    """Return the pieces that fill a whole window. They are placed first, in document order."""
    starts_expr = f"explode(sequence(0, doc_tokens - {window}, {window})) AS start"
    pieces = corpus.rows.filter(f"doc_tokens >= {window}").selectExpr(
        "number", starts_expr
    )
    numbered = number_sorted_rows(pieces, ["number", "start"], "place", start=0)
    return numbered.selectExpr(
        "number", f"{window}L AS length", f"place * {window} AS position"
    )


def _pack_shared_windows(
    corpus: TokenizedCorpus, window: int, config: RetrievalConfig
) -> list[DataFrame]:
    """Pack the remaining tokens into windows, returning one stored table of pieces per round."""
    pool = corpus.rows.selectExpr("number", f"doc_tokens % {window} AS remaining")
    pool, pool_metrics = store_with_metrics(
        pool.filter("remaining > 0"), tokens="sum(remaining)"
    )
    if not pool_metrics["tokens"]:
        return []
    index = _ShardedIndex(corpus, config)
    position = corpus.tokens - pool_metrics["tokens"]
    round_results, num_seeds = [], _FIRST_SEEDS
    while True:
        num_seeds = min(num_seeds, index.most_seeds(config.turn_matches))
        responses = index.search(pool, num_seeds, config.turn_matches).repartition(1)
        fill_windows = partial(_fill_windows, position, window)
        pieces = responses.mapInArrow(
            fill_windows, ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
        )
        pieces, metrics = store_with_metrics(
            pieces,
            position="max(position + length)",
            seed="max(seed)",
            seeds="max(seeds_seen)",
        )
        round_results.append(pieces.select("number", "length", "position"))
        if (position := metrics["position"]) == corpus.tokens:
            return round_results
        # Fewer seeds get more matches each, so after a partial window, back off to the geometric
        # mean of the requested and processed seed counts.
        is_partial = position % window > 0
        num_seeds = (
            isqrt(num_seeds * metrics["seeds"])
            if is_partial
            else ceil(1.25 * num_seeds)
        )
        token_deltas = pool.union(pieces.selectExpr("number", "-length"))
        remaining_df = token_deltas.groupBy("number").agg(
            F.sum("remaining").alias("remaining")
        )
        pool = store(
            remaining_df.filter(
                f"remaining > 0 OR number = {metrics['seed'] if is_partial else -1}"
            )
        )


def _split_documents(dtype: str, window: int, batches: Batches) -> Batches:
    """Split documents into their ``pieces``, which must be sorted by position."""
    for batch in arrays.split_batches(batches, "ids"):
        offsets, ids = arrays.from_binary(batch["ids"], dtype)
        doc_indices = batch["pieces"].value_parent_indices()
        positions, lengths = map(np.asarray, batch["pieces"].flatten().flatten())
        piece_offsets = arrays.counts_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - offsets[doc_indices],
                "length": lengths,
                "doc_tokens": batch["doc_tokens"].take(doc_indices),
                "sequence_id": positions // window,
                "offset": positions % window,
                "ids": arrays.to_binary(piece_offsets, ids.astype("<u4")),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 4096,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into ``window``-token sequences.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (0-based), ``offset`` (in the sequence) and ``ids``
    (little-endian unsigned 32-bit integers). Every token is in exactly one piece.

    Null or empty text yields only ``eos_id``, and long text is never truncated. Rows with a null id
    come first, and duplicate rows are each packed. Seeds are selected and ties are broken in id
    order, so the result does not depend on the partitioning. Other columns are ignored, and an
    empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    corpus = tokenize(docs, tokenizer_path, eos_id)
    pieces = union_all(
        [
            _pack_single_document_windows(corpus, window),
            *_pack_shared_windows(corpus, window, config),
        ]
    )
    pieces_agg = F.expr("sort_array(collect_list(struct(position, length))) AS pieces")
    docs_with_pieces = corpus.rows.join(
        pieces.groupBy("number").agg(pieces_agg), "number"
    )
    return docs_with_pieces.mapInArrow(
        partial(_split_documents, corpus.dtype, window), _PIECE_SCHEMA
    )
