"""Deduplicate passages across documents using difference-cover anchors.

A difference cover is a set of residues modulo a period in which every difference occurs. Whatever
the offset between two copies of a passage, within one period there is therefore a word that falls
on a cover position in both. Only the short word n-grams at cover positions, the anchors, are
compared across the corpus. Each anchor that two documents share is then expanded to the full
windows containing it, and only those windows are compared.

Occurrences are never compared pairwise. Both passes only need the minimum document id per hash,
and each task deduplicates locally before the shuffle, so even a passage found in a third of all
documents is shuffled only once per few megabytes of text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.stages import select_keyed_texts, sparse_join, store
from boutbook.llm.words import WordBatch

# Bounds on the bytes of input text per hash bucket, since each bucket is processed in memory.
_MIN_BUCKET_BYTES = 1 << 19
_MAX_BUCKET_BYTES = 16 << 20
_SLICE_BYTES = 4 << 20
_PLACE = np.dtype([("position", "<i4"), ("doc_id", "<i8"), ("text_hash", "<i4")])


@dataclass(frozen=True)
class DifferenceCover:
    period: int = 7
    residues: tuple[int, ...] = (0, 1, 3)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        return in_cover[positions % self.period]


def _flag_duplicate_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash also occurs under a smaller id, and under any other id."""
    order = np.argsort(hashes)
    group_offsets = arrays.find_run_offsets(hashes[order])
    ids = doc_ids[order]
    min_ids = np.minimum.reduceat(ids, group_offsets[:-1])
    max_ids = np.maximum.reduceat(ids, group_offsets[:-1])
    is_duplicate, is_shared = np.empty((2, len(order)), bool)
    is_duplicate[order] = ids > np.repeat(min_ids, np.diff(group_offsets))
    is_shared[order] = np.repeat(min_ids != max_ids, np.diff(group_offsets))
    return is_duplicate, is_shared


def _partition_records(
    records: np.ndarray, keys: np.ndarray, buckets: int, settled: bool
) -> pa.RecordBatch:
    """Hash-partition records by key, packing each bucket's records into a single row."""
    bucket_ids = (arrays.splitmix64(keys) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.find_run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "settled": np.full(len(offsets) - 1, settled),
            "records": arrays.to_binary(offsets, records.take(order)),
        }
    )


def _group_positions_by_document(parcels: pa.Table) -> pa.Table:
    locations = arrays.from_binary(parcels["records"], _PLACE)[1]
    locations = locations.take(
        np.lexsort([locations["text_hash"], locations["doc_id"]])
    )
    offsets = arrays.find_run_offsets(locations["doc_id"], locations["text_hash"])
    key_columns = {
        name: locations[name][offsets[:-1]] for name in ("doc_id", "text_hash")
    }
    return pa.table(
        {
            **key_columns,
            "positions": arrays.to_lists(offsets, locations["position"].copy()),
        }
    )


def _find_repeated_positions(
    docs: DataFrame,
    select_candidates: Callable[[pa.RecordBatch, WordBatch], np.ndarray],
    width: int,
    buckets: int,
    screening: bool,
) -> DataFrame:
    """Return each document's candidate ``positions`` that start a repeated ``width``-word shingle.

    With ``screening``, a match in any other document counts and hashes are truncated to 32 bits
    within a bucket, since a false positive only costs time. Otherwise only smaller ids count, and
    two windows match if they share both a 64-bit hash and the bucket assigned by a second,
    independent hash.
    """
    occurrence_dtype = np.dtype(
        [("hash", "<i4" if screening else "<i8"), ("place", _PLACE)]
    )
    schema = "bucket int, settled boolean, records binary"

    def find_local_duplicates(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, size=_SLICE_BYTES):
            words = WordBatch(batch["text"])
            candidates = select_candidates(batch, words)
            row_indices = words.text_of(candidates)
            hashes = words.shingles(width)[candidates]
            occurrences = np.empty(len(candidates), occurrence_dtype)
            occurrences["hash"], locations = (
                words.shingles(width, seed=1)[candidates],
                occurrences["place"],
            )
            locations["position"] = candidates - words.offsets[row_indices]
            for name in ("doc_id", "text_hash"):
                locations[name] = np.asarray(batch[name])[row_indices]
            is_duplicate, is_shared = _flag_duplicate_hashes(
                hashes, locations["doc_id"]
            )
            matches = locations.compress(is_shared if screening else is_duplicate)
            yield _partition_records(matches, matches["doc_id"], buckets, settled=True)
            yield _partition_records(
                occurrences.compress(~is_duplicate),
                hashes[~is_duplicate],
                buckets,
                settled=False,
            )

    def find_bucket_duplicates(parcels: pa.Table) -> pa.Table:
        records = parcels["records"]
        settled = parcels["settled"]
        occurrences = arrays.from_binary(
            records.filter(pc.invert(settled)), occurrence_dtype
        )[1]
        is_duplicate, is_shared = _flag_duplicate_hashes(
            occurrences["hash"].copy(), occurrences["place"]["doc_id"]
        )
        local_matches = arrays.from_binary(records.filter(settled), _PLACE)[1]
        matches = np.concatenate(
            [
                local_matches,
                occurrences["place"].compress(is_shared if screening else is_duplicate),
            ]
        )
        return pa.table(
            _partition_records(matches, matches["doc_id"], buckets, settled=True)
        )

    by_hash = docs.mapInArrow(find_local_duplicates, schema).groupBy("bucket")
    by_document = by_hash.applyInArrow(find_bucket_duplicates, schema).groupBy("bucket")
    output_schema = "doc_id bigint, text_hash int, positions array<int>"
    return store(by_document.applyInArrow(_group_positions_by_document, output_schema))


def _positions_to_word_indices(batch: pa.RecordBatch, words: WordBatch) -> np.ndarray:
    """Convert per-document ``positions`` to sorted, distinct word indices within the batch."""
    offsets, positions = arrays.from_lists(batch["positions"])
    return arrays.distinct(
        words.offsets[arrays.offsets_to_row_indices(offsets)] + positions
    )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Both ``starts`` and ``ends`` must be sorted in ascending order."""
    is_disjoint = starts[1:] >= ends[:-1]
    return (
        np.r_[starts[:1], starts[1:][is_disjoint]],
        np.r_[ends[:-1][is_disjoint], ends[-1:]],
    )


def _remove_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove the windows starting at ``positions`` from each text in the batch."""
    words = WordBatch(batch["text"])
    window_starts = _positions_to_word_indices(batch, words)
    starts, ends = _merged(window_starts, window_starts + window)
    row_indices = words.text_of(starts)
    spans = [
        (boundary - words.offsets[row_indices]).astype(np.int32)
        for boundary in (starts, ends)
    ]
    # Keep one trailing space after each retained word.
    keep_mask = arrays.mask_outside_spans(
        len(words.data), words.starts[starts], words.ends[ends - 1] + 1
    )
    keep_mask &= words.in_word | np.roll(words.in_word, 1)
    sizes = (words.ends - words.starts + 1) * arrays.mask_outside_spans(
        len(words.starts), starts, ends
    )
    retained = np.frombuffer(words.data, np.uint8)[keep_mask]
    retained = arrays.to_binary(
        arrays.counts_to_offsets(sizes)[words.offsets], retained
    ).view(pa.string())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(row_indices, ends - starts, len(batch)).astype(
                np.int64
            ),
            "removed": arrays.to_lists(
                np.searchsorted(starts, words.offsets),
                pa.StructArray.from_arrays(spans, ["start", "end"]),
            ),
            "text": pc.ascii_rtrim(retained, " "),
        }
    )


def _estimate_bucket_count(docs: DataFrame) -> int:
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        ceil(total_bytes / _MAX_BUCKET_BYTES),
        min(ceil(total_bytes / _MIN_BUCKET_BYTES), 4 * num_partitions),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single id are kept. Returns one row per input
    row, with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (zero-based, end-exclusive spans
    of word positions) and ``text`` (the remaining words, joined by single spaces).

    Null or empty texts have no words, and texts are never truncated. Rows with a null id are
    excluded from matching and keep all their words. Rows that share an id are each evaluated on
    their own text. Other columns are ignored, and empty input produces an empty result.
    """
    anchor_width = window - cover.period + 1
    if anchor_width < 1:
        raise ValueError(
            f"a window of {window} words needs a cover with at most that period"
        )

    def select_anchors(batch: pa.RecordBatch, words: WordBatch) -> np.ndarray:
        counts = np.where(words.counts >= window, words.counts - anchor_width + 1, 0)
        return arrays.concat_ranges(words.offsets[:-1], counts)[
            cover.holds(arrays.concat_ranges(0, counts))
        ]

    def expand_anchors(batch: pa.RecordBatch, words: WordBatch) -> np.ndarray:
        anchor_starts = _positions_to_word_indices(batch, words)
        row_indices = words.text_of(anchor_starts)
        starts, ends = _merged(
            np.maximum(
                anchor_starts + anchor_width - window, words.offsets[row_indices]
            ),
            np.minimum(anchor_starts, words.offsets[row_indices + 1] - window) + 1,
        )
        return arrays.concat_ranges(starts, ends - starts)

    def remove_duplicates(batches: Batches) -> Batches:
        return (
            _remove_windows(batch, window) for batch in arrays.split_batches(batches)
        )

    docs = select_keyed_texts(docs)
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    buckets = _estimate_bucket_count(docs)
    candidate_docs = sparse_join(
        docs_with_id,
        _find_repeated_positions(
            docs_with_id, select_anchors, anchor_width, buckets, screening=True
        ),
    )
    duplicate_windows = _find_repeated_positions(
        candidate_docs, expand_anchors, window, buckets, screening=False
    )
    return sparse_join(docs, duplicate_windows, how="left").mapInArrow(
        remove_duplicates,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start: int, end: int>>, text string",
    )
