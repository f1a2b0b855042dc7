"""Deduplicate exact byte substrings using a partitioned suffix array.

A suffix's window is its first ``length`` bytes, and its anchor is that window's minimizer: the
n-gram with the smallest hash. Equal windows have equal anchors, so the corpus suffix array can be
partitioned into one small array per anchor. Consecutive suffixes with the same anchor are shuffled
together as one text segment.

1. Count anchors. Each group of texts (a ``lot``) partitions its anchors across shards, which return
   the repeated ones. A suffix whose anchor occurs once is unique and needs no further work.
2. Extract the remaining segments and repartition them by anchor. Tasks sort their suffixes block by
   block using bucket-pointer refinement, with identical segments represented by the earliest one.
   In each final bucket, all but the earliest suffix are duplicates.
3. Join the duplicate spans back to their documents.

Hashes only determine partitioning; equality is checked on the actual bytes. Skewed anchors are
salted so that their segments are sorted in parts of bounded size. The suffixes that are the
earliest in their part then go through the same steps again with longer anchors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.bucket_refinement import MAX_BYTES, bucket_pointers
from boutbook.llm.stages import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sparse_join,
    store,
    store_with_metrics,
    store_with_totals,
)
from boutbook.llm.words import encode_utf8
from boutbook.tables import union_all

# Columns that locate a ``text``, whether it is a whole document or a segment of one.
_PLACE = (*DOCUMENT_KEY, "start")
_PLACE_TYPES = "doc_id bigint, text_hash int, start int"
# Hash texts and sort suffixes in blocks that fit in the CPU cache.
_BLOCK_BYTES = 56 << 10
# Approximate number of anchors per ``lot`` of texts and per shard.
_ANCHORS_AT_ONCE = 1 << 19
# A segment to extract from its text. ``parts`` is the number of salt values for its ``anchor``.
_SHARED = np.dtype(
    [
        ("skipped", "<i4"),
        ("size", "<i4"),
        ("anchor", "<i8"),
        ("parts", "<i4"),
        ("echo", "?"),
    ]
)


@dataclass(frozen=True)
class WindowConfig:
    """Minimum match size in bytes (``length``) and target segments per sort bucket (``crowd``)."""

    length: int = 100
    crowd: int = 1024

    def __post_init__(self):
        if self.length < 1 or self.crowd < 2:
            raise ValueError("the length must be at least 1, and the crowd at least 2")
        if 4 * self.length * self.crowd + _BLOCK_BYTES > MAX_BYTES:
            raise ValueError(f"windows of {self.length} bytes need a smaller crowd")

    def grams(self) -> Iterator[int]:
        """Yield growing anchor lengths. The first is selective, yet still covers many windows."""
        slack = self.length - (1 << max(self.length // 3, 1).bit_length() - 1)
        while True:
            yield self.length - slack
            slack //= 9


def _hash_ngrams(data: bytes, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes starting at each position."""
    width = 1 << min(gram, 8).bit_length() - 1
    hashes = arrays.splitmix64(
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    )
    while step := min(width, gram - width):
        hashes = hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * width) + hashes[step:]
        width += step
    return hashes.view(np.int64)


def _sliding_reduce(reduce_fn: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum over each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered = covered + step
    return values


class _Segments:
    """Segments of a batch of texts, indexed consecutively. Text ``t`` starts at ``offsets[t]``.

    Segment ``i`` contains the ``counts[i]`` windows starting at ``data[starts[i]]``.
    """

    def __init__(self, texts: pa.Array, length: int, gram: int):
        contents = encode_utf8(texts)
        self.data = b"".join([*contents, bytes(length)])
        self.bounds = arrays.counts_to_offsets([len(content) for content in contents])
        self._reach = length - gram + 1
        self._hashes = _hash_ngrams(self.data, gram)
        self._least = _sliding_reduce(np.minimum, self._hashes, self._reach)
        start_limits = np.maximum(self.bounds[1:] - length + 1, self.bounds[:-1])
        split_points = arrays.distinct(
            np.concatenate(
                [arrays.find_run_offsets(self._least), self.bounds, start_limits]
            )
        )
        # Cap the segment length, since periodic text can keep the same anchor indefinitely.
        chunk_counts = -(-np.diff(split_points) // self._reach)
        starts = np.repeat(
            split_points[:-1], chunk_counts
        ) + self._reach * arrays.concat_ranges(0, chunk_counts)
        in_bounds = (
            starts
            < np.r_[start_limits, 0][np.searchsorted(self.bounds, starts, "right") - 1]
        )
        self.starts = starts[in_bounds]
        self.counts = np.diff(starts, append=split_points[-1])[in_bounds]
        self.anchors = self._least[self.starts]
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def echoing(self) -> np.ndarray:
        """Flag segments that may contain the same window twice.

        In these, the anchor hash is unchanged after its n-gram slides out of the window.
        """
        recurrences = np.flatnonzero(
            self._hashes[: len(self._least) - 1] == self._least[1:]
        )
        return recurrences.searchsorted(
            self.starts + self.counts - 1
        ) > recurrences.searchsorted(self.starts)


def _list_segments(length: int, gram: int, lot_size: int, batches: Batches) -> Batches:
    """Yield each text's task-local ``lot`` and segment anchors, window counts and repeat flags."""
    num_anchors = 0
    for batch in arrays.split_batches(batches):
        blocks = []
        for block in arrays.split_batches([batch], size=_BLOCK_BYTES):
            segments = _Segments(block["text"], length, gram)
            blocks.append(
                (
                    np.diff(segments.offsets),
                    segments.anchors,
                    segments.counts,
                    segments.echoing(),
                )
            )
        segment_counts, anchors, window_counts, may_self_repeat = map(
            np.concatenate, zip(*blocks)
        )
        offsets = arrays.counts_to_offsets(segment_counts)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _PLACE},
                "lot": (num_anchors + offsets[:-1]) // lot_size,
                # Minimum hashes skew low, so rehash them to distribute evenly across shards.
                "anchors": arrays.to_binary(offsets, arrays.splitmix64(anchors)),
                "counts": arrays.to_binary(offsets, window_counts.astype("<i4")),
                "echoes": arrays.to_binary(offsets, may_self_repeat),
            }
        )
        num_anchors += len(anchors)


def _partition_anchors(shards: int, batches: Batches) -> Batches:
    """Pack distinct ``anchors`` and their counts (``sizes``) into one row per lot and shard."""
    for batch in batches:
        lot_offsets = arrays.find_run_offsets(np.asarray(batch["lot"]))
        for start, end in zip(lot_offsets, lot_offsets[1:]):
            anchors = np.sort(arrays.from_binary(batch["anchors"][start:end], "<u8")[1])
            run_offsets = arrays.find_run_offsets(anchors)
            anchors = anchors[run_offsets[:-1]]
            shard_ids = ((anchors >> 32) * shards >> 32).astype(np.int32)
            shard_offsets = arrays.find_run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[shard_offsets[:-1]],
                    "lot": pa.repeat(batch["lot"][start], len(shard_offsets) - 1),
                    "anchors": arrays.to_binary(shard_offsets, anchors),
                    "sizes": arrays.to_binary(
                        shard_offsets, np.diff(run_offsets).astype("<i4")
                    ),
                }
            )


def _find_repeated_anchors(crowd: int, shard: pa.Table) -> pa.Table:
    """Return the repeated ``anchors`` in each row of a shard and how many ``parts`` each needs."""
    offsets, anchors = arrays.from_binary(shard["anchors"], "<i8")
    codes = np.asarray(pc.dictionary_encode(anchors).indices)
    counts = np.bincount(codes, arrays.from_binary(shard["sizes"], "<i4")[1])[codes]
    repeated = np.flatnonzero(counts > 1)
    pack = partial(arrays.to_binary, repeated.searchsorted(offsets))
    parts = pack(np.ceil(counts[repeated] / crowd).astype("<i4"))
    return pa.table(
        {"lot": shard["lot"], "anchors": pack(anchors[repeated]), "parts": parts}
    )


def _select_candidate_segments(
    length: int, texts: pa.Table, shard_results: pa.Table
) -> pa.Table:
    """Return the segments that may contain a duplicate (``shared``) for each text in a lot."""
    offsets, anchors = arrays.from_binary(texts["anchors"], "<i8")
    _, window_counts = arrays.from_binary(texts["counts"], "<i4")
    _, may_self_repeat = arrays.from_binary(texts["echoes"], bool)
    _, repeated_anchors = arrays.from_binary(shard_results["anchors"], "<i8")
    match_indices = np.asarray(
        pc.index_in(anchors, pa.array(repeated_anchors)).fill_null(-1)
    )
    selected = np.flatnonzero((match_indices >= 0) | may_self_repeat)
    window_offsets = arrays.counts_to_offsets(window_counts)
    bounds = selected.searchsorted(offsets)
    candidates = np.empty(len(selected), _SHARED)
    candidates["skipped"] = window_offsets[selected] - np.repeat(
        window_offsets[offsets[:-1]], np.diff(bounds)
    )
    candidates["size"] = window_counts[selected] + length - 1
    candidates["anchor"], candidates["echo"] = (
        anchors[selected],
        may_self_repeat[selected],
    )
    candidates["parts"] = np.r_[
        arrays.from_binary(shard_results["parts"], "<i4")[1], 1
    ][match_indices[selected]]
    result = texts.select(_PLACE).append_column(
        "shared", arrays.to_binary(bounds, candidates)
    )
    return result.filter(np.diff(bounds) > 0)


def _extract_segments(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches):
        contents = encode_utf8(batch["text"])
        offsets, segments = arrays.from_binary(batch["shared"], _SHARED)
        row_indices, starts = (
            arrays.offsets_to_row_indices(offsets),
            segments["skipped"],
        )
        spans = zip(
            row_indices.tolist(), starts.tolist(), (starts + segments["size"]).tolist()
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
                "start": starts + batch["start"].take(row_indices),
                **{name: segments[name].copy() for name in ("anchor", "parts", "echo")},
                "text": pa.array(
                    [contents[row][start:end] for row, start, end in spans], pa.binary()
                ),
            }
        )


def _find_shared_segments(
    texts: DataFrame, config: WindowConfig, gram: int
) -> DataFrame:
    """Return each segment with a repeated ``anchor`` and that anchor's salt count (``parts``)."""

    def find_repeated(shard: pa.Table) -> pa.Table:
        return _find_repeated_anchors(config.crowd, shard)

    def select_candidates(lot: pa.Table, shard_results: pa.Table) -> pa.Table:
        return _select_candidate_segments(config.length, lot, shard_results)

    segments = texts.mapInArrow(
        partial(_list_segments, config.length, gram, _ANCHORS_AT_ONCE),
        f"{_PLACE_TYPES}, lot bigint, anchors binary, counts binary, echoes binary",
    ).withColumn("lot", F.expr("shiftleft(bigint(spark_partition_id()), 32) + lot"))
    segments, totals = store_with_totals(segments, anchors="length(echoes)")
    sharded_anchors = segments.select("lot", "anchors").mapInArrow(
        partial(_partition_anchors, totals["anchors"] // _ANCHORS_AT_ONCE + 1),
        "shard int, lot bigint, anchors binary, sizes binary",
    )
    schema = "lot bigint, anchors binary, parts binary"
    repeated_anchors = sharded_anchors.groupBy("shard").applyInArrow(
        find_repeated, schema
    )
    by_lot = segments.groupBy("lot").cogroup(repeated_anchors.groupBy("lot"))
    candidates = store(
        by_lot.applyInArrow(select_candidates, f"{_PLACE_TYPES}, shared binary")
    )
    schema = f"{_PLACE_TYPES}, anchor bigint, parts int, echo boolean, text binary"
    return store(
        sparse_join(texts, candidates, _PLACE).mapInArrow(_extract_segments, schema)
    )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch segments on bucket boundaries. Input must be sorted by bucket and location."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        # Deduplicate by location: identical rows emit the same segments, and neither is earlier.
        batch = batch.take(
            arrays.find_run_offsets(*(np.asarray(batch[name]) for name in _PLACE))[:-1]
        )
        if last_bucket_start := arrays.find_run_offsets(np.asarray(batch["bucket"]))[
            -2
        ]:
            yield batch.slice(0, last_bucket_start)
        remainder = [batch.slice(last_bucket_start)]
    yield from remainder


def _sort_buckets(batch: pa.RecordBatch, length: int) -> Batches:
    """Apply ``_sort_block`` to whole buckets, sorting identical segments only once per bucket."""
    buckets = arrays.offsets_to_row_indices(
        arrays.find_run_offsets(np.asarray(batch["bucket"]))
    )
    dedup_keys = buckets * len(batch) + np.asarray(
        batch["text"].dictionary_encode().indices
    )
    unique_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
    duplicates = batch.take(np.delete(np.arange(len(batch)), unique_indices))
    ends = pc.add(duplicates["start"], pc.binary_length(duplicates["text"]))
    spans = duplicates.select(_PLACE).append_column("end", ends)
    yield spans.append_column("text", pa.repeat(b"", len(spans)))

    # If an anchor has only one distinct segment, any remaining duplicates are within that segment.
    has_variants = np.bincount(buckets[unique_indices])[buckets] > 1
    needs_sort = (
        has_variants | (np.asarray(batch["parts"]) > 1) | np.asarray(batch["echo"])
    )
    batch = batch.take(unique_indices[needs_sort[unique_indices]])
    bucket_offsets = arrays.find_run_offsets(np.asarray(batch["bucket"]))
    byte_offsets = arrays.counts_to_offsets(np.asarray(pc.binary_length(batch["text"])))
    block_offsets = bucket_offsets[
        arrays.find_run_offsets(byte_offsets[bucket_offsets[:-1]] // _BLOCK_BYTES)
    ]
    yield from (
        _sort_block(batch[start:end], length)
        for start, end in zip(block_offsets, block_offsets[1:])
    )


def _sort_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return a block's duplicate spans (empty ``text``) and unresolved spans (with ``text``)."""
    block = block.take(np.lexsort([block[name] for name in reversed(_PLACE)]))
    offsets, data = arrays.from_binary(block["text"], np.uint8)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    suffixes = np.flatnonzero(suffix_lengths >= length)
    buckets = bucket_pointers(data, suffix_lengths, length)[suffixes]
    earliest = np.full(len(data), len(data))
    np.minimum.at(earliest, buckets, suffixes)
    is_duplicate = earliest[buckets] < suffixes

    segment_indices = arrays.offsets_to_row_indices(
        arrays.counts_to_offsets(np.diff(offsets) - length + 1)
    )
    span_offsets = arrays.find_run_offsets(is_duplicate, segment_indices)
    emit_mask = is_duplicate[span_offsets[:-1]] | (
        np.asarray(block["parts"])[segment_indices[span_offsets[:-1]]] > 1
    )
    first_indices = span_offsets[:-1][emit_mask]
    sizes = np.diff(span_offsets)[emit_mask] + length - 1
    row_indices = segment_indices[first_indices]
    unresolved_sizes = sizes * ~is_duplicate[first_indices]
    starts = (
        np.asarray(block["start"])[row_indices]
        + suffixes[first_indices]
        - offsets[row_indices]
    )
    content = data[arrays.concat_ranges(suffixes[first_indices], unresolved_sizes)]
    return pa.record_batch(
        {
            **{name: block[name].take(row_indices) for name in DOCUMENT_KEY},
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
            "text": arrays.to_binary(
                arrays.counts_to_offsets(unresolved_sizes), content
            ),
        }
    )


def _find_repeated_spans(docs: DataFrame, config: WindowConfig) -> Iterator[DataFrame]:
    """Yield the spans whose windows also occur earlier, as one DataFrame per anchor length."""

    def sort_suffixes(batches: Batches) -> Batches:
        for batch in _rebatch_by_bucket(batches):
            yield pa.concat_batches(list(_sort_buckets(batch, config.length)))

    texts = docs.selectExpr(*DOCUMENT_KEY, "0 AS start", "binary(text) AS text")
    salted_key = F.xxhash64("anchor", F.pmod(F.hash(*_PLACE), "parts"))
    for gram in config.grams():
        segments = (
            _find_shared_segments(texts, config, gram)
            .withColumn("bucket", salted_key)
            .drop("anchor")
        )
        sorted_segments = segments.repartition("bucket").sortWithinPartitions(
            "bucket", *_PLACE
        )
        spans = sorted_segments.mapInArrow(
            sort_suffixes, f"{_PLACE_TYPES}, end int, text binary"
        )
        spans, metrics = store_with_metrics(
            spans, unsettled="count_if(length(text) > 0)"
        )
        yield spans.filter("length(text) = 0").drop("text")
        if not metrics["unsettled"]:
            break
        texts = spans.filter("length(text) > 0").drop("end")


def _remove_spans(batches: Batches) -> Batches:
    """Remove ``spans`` from each text. Spans must be sorted by start offset."""
    for batch in arrays.split_batches(batches):
        contents = encode_utf8(batch["text"])
        bounds = arrays.counts_to_offsets([len(content) for content in contents])
        row_indices = np.asarray(batch["spans"].value_parent_indices())
        starts, ends = (
            bounds[row_indices] + boundary
            for boundary in batch["spans"].flatten().flatten()
        )
        ends = np.maximum.accumulate(ends)
        run_offsets = arrays.find_run_offsets(
            np.cumsum(starts > np.roll(ends, 1)), row_indices
        )
        starts, ends, row_indices = (
            starts[run_offsets[:-1]],
            ends[run_offsets[1:] - 1],
            row_indices[run_offsets[:-1]],
        )
        offsets = np.searchsorted(row_indices, np.arange(len(bounds)))
        cumulative_removed = arrays.counts_to_offsets(ends - starts)[offsets]
        retained = np.frombuffer(b"".join(contents), np.uint8)[
            arrays.mask_outside_spans(bounds[-1], starts, ends)
        ]
        spans = [
            (boundary - bounds[row_indices]).astype(np.int32)
            for boundary in (starts, ends)
        ]
        removed_spans = pa.StructArray.from_arrays(spans, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": np.diff(cumulative_removed),
                "removed": arrays.to_lists(offsets, removed_spans),
                "kept": arrays.to_binary(bounds - cumulative_removed, retained),
            }
        )


def remove_repeated_bytes(
    docs: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove every sequence of ``config.length`` bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller ``doc_id`` or a smaller offset in the same text,
    even if the two overlap. Texts are encoded as UTF-8, matches never cross text boundaries, and
    all matching uses the original input. Returns one row per input row, with ``doc_id``,
    ``n_bytes``, ``n_removed``, ``removed`` (maximal zero-based, end-exclusive byte spans) and
    ``kept``. The ``kept`` column is binary because a span may end inside a multibyte character.

    Null texts are treated as empty, and texts are never truncated. Rows with a null id are excluded
    from matching and keep all their bytes. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Other columns are
    ignored, and empty input produces an empty result.
    """
    docs = select_keyed_texts(docs)
    duplicate_spans = union_all(
        _find_repeated_spans(docs.filter("doc_id IS NOT NULL"), config)
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_by_document = store(
        duplicate_spans.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_spans)
    )
    return sparse_join(docs, spans_by_document, how="left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, n_removed bigint, "
        "removed array<struct<start: int, end: int>>, kept binary",
    )
