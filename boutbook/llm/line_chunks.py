"""Corpus-wide deduplication of multi-line blocks using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends at each local minimum.
Boundaries therefore depend only on a few nearby lines: a block is chunked the same way wherever it
appears, and inserting a line affects only the adjacent chunks. The hash skips blank lines so that
paragraph spacing does not produce chunks that are too short to compare.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.stages import (
    DOCUMENT_KEY,
    select_keyed_texts,
    transform_texts,
    sparse_join,
    store,
)
from boutbook.llm.words import SPACE, hash_ngrams, hash_spans, encode_utf8
from boutbook.operators.skew import skew_join

_CHUNK_SCHEMA = "doc_id bigint, text_hash int, start int, end int, digest bigint"


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    The rolling hash covers ``rolling_lines`` lines, and a boundary is a local minimum within
    ``radius`` lines on either side. Chunks then have more than ``radius`` lines, and
    ``2 * radius + 1`` on average. A run of identical lines, where all hashes tie, is split into
    chunks of exactly that average size.
    """

    rolling_lines: int = 2
    radius: int = 1

    def __post_init__(self):
        if min(self.rolling_lines, self.radius) < 1:
            raise ValueError("rolling_lines and radius must be positive")

    def first_lines(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each chunk's first line index, given the line hashes and per-text line offsets."""
        doc_indices = arrays.offsets_to_row_indices(offsets)
        line_indices = np.arange(len(hashes))
        # Zero-pad between texts so the rolling hash never includes lines from the previous text.
        padded = np.zeros(len(hashes) + self.rolling_lines * len(offsets), np.uint64)
        window_starts = line_indices + self.rolling_lines * doc_indices
        padded[window_starts + self.rolling_lines - 1] = hashes
        rolling = hash_ngrams(padded, self.rolling_lines)[window_starts]
        lines_before = line_indices - offsets[doc_indices]
        lines_after = offsets[doc_indices + 1] - line_indices - 1
        is_minimum = (lines_before >= self.radius) & (lines_after > self.radius)
        for shift in range(1, self.radius + 1):
            is_minimum &= (rolling <= np.roll(rolling, shift)) & (
                rolling <= np.roll(rolling, -shift)
            )
        # Minima within a radius of each other are ties; subsample each run starting from its first.
        minima = np.flatnonzero(is_minimum)
        tie_offsets = arrays.find_run_offsets(
            np.cumsum(np.diff(minima, prepend=0) > self.radius)
        )
        minima = minima[
            arrays.concat_ranges(0, np.diff(tie_offsets)) % (2 * self.radius + 1) == 0
        ]
        return np.sort(np.r_[np.flatnonzero(lines_before == 0), minima + 1])


def _chunk_batch(batch: pa.RecordBatch, config: ChunkingConfig) -> pa.RecordBatch:
    encoded_texts = encode_utf8(batch["text"])
    data = b"\n".join([*encoded_texts, b""])
    byte_values = np.frombuffer(data, np.uint8)
    line_ends = np.flatnonzero(byte_values == ord("\n"))
    line_starts = np.r_[0, line_ends[:-1] + 1]
    text_starts = arrays.counts_to_offsets(
        [len(content) + 1 for content in encoded_texts]
    )
    offsets = np.searchsorted(line_starts, text_starts)
    hashes = hash_spans(data, line_starts, line_ends)

    is_nonblank = np.maximum.reduceat(byte_values, line_starts) > SPACE
    nonblank_lines = np.flatnonzero(is_nonblank)
    nonblank_offsets = np.searchsorted(nonblank_lines, offsets)
    chunk_starts = config.first_lines(hashes[nonblank_lines], nonblank_offsets)
    # Blank lines belong to the preceding chunk; leading blank lines belong to the first chunk.
    first_lines = np.sort(
        np.r_[
            offsets[:-1],
            nonblank_lines[chunk_starts[~np.isin(chunk_starts, nonblank_offsets)]],
        ]
    )
    sizes = np.diff(first_lines, append=len(hashes))
    digests = np.add.reduceat(
        arrays.splitmix64(hashes + arrays.splitmix64(arrays.concat_ranges(1, sizes))),
        first_lines,
    )
    is_multiline = np.add.reduceat(is_nonblank.astype(np.int32), first_lines) > 1
    first_lines, last_lines = (
        first_lines[is_multiline],
        (first_lines + sizes - 1)[is_multiline],
    )
    doc_indices = arrays.offsets_to_row_indices(offsets)[first_lines]
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_indices) for name in DOCUMENT_KEY},
            "start": (line_starts[first_lines] - text_starts[doc_indices]).astype(
                np.int32
            ),
            "end": (line_ends[last_lines] - text_starts[doc_indices]).astype(np.int32),
            "digest": digests[is_multiline].view(np.int64),
        }
    )


def compute_line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the byte span and ``digest`` of every chunk with at least two non-blank lines."""

    def chunk_batches(batches: Batches) -> Batches:
        return (_chunk_batch(batch, config) for batch in arrays.split_batches(batches))

    return (
        select_keyed_texts(docs)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    )


def _group_by_document(chunks: DataFrame, *extra_fields: str) -> DataFrame:
    sorted_chunks = F.sort_array(F.collect_set(F.struct("start", "end", *extra_fields)))
    return store(chunks.groupBy(*DOCUMENT_KEY).agg(sorted_chunks.alias("chunks")))


def _with_content(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches):
        encoded_texts, chunks = encode_utf8(batch["text"]), batch["chunks"]
        doc_indices, (starts, ends, digests) = (
            chunks.value_parent_indices(),
            chunks.flatten().flatten(),
        )
        spans = zip(doc_indices.to_pylist(), starts.to_pylist(), ends.to_pylist())
        content = pa.array(
            [encoded_texts[doc_index][start:end] for doc_index, start, end in spans],
            pa.binary(),
        )
        key_columns = {name: batch[name].take(doc_indices) for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {
                **key_columns,
                "start": starts,
                "end": ends,
                "digest": digests,
                "content": content,
            }
        )


def find_repeated_chunks(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the chunks that duplicate an earlier one, by id and position, with ``first_doc_id``.

    ``chunks`` is the output of ``compute_line_chunks``. Digests only identify candidates: chunks
    that share a digest are re-read and compared byte by byte.
    """
    chunks = store(chunks)
    duplicate_digests = (
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = _group_by_document(
        skew_join(chunks, duplicate_digests, "digest", "left_semi"), "digest"
    )
    candidate_docs = sparse_join(select_keyed_texts(docs), candidates)
    chunk_contents = store(
        candidate_docs.mapInArrow(_with_content, f"{_CHUNK_SCHEMA}, content binary")
    )
    position = F.struct(*DOCUMENT_KEY, "start")
    first_occurrences = chunk_contents.groupBy("digest", "content").agg(
        F.min(position).alias("first")
    )
    duplicates = skew_join(
        chunk_contents, first_occurrences, ["digest", "content"]
    ).filter(position != F.col("first"))
    return duplicates.select(
        *DOCUMENT_KEY, "start", "end", F.col("first.doc_id").alias("first_doc_id")
    )


def _remove_chunks(texts: pa.Array, chunks: pa.Array) -> pa.Array:
    def remove_spans(content: bytes | None, spans: list[dict] | None) -> bytes | None:
        if not spans:
            return content
        lines = content + b"\n"
        starts = [0, *(span["end"] + 1 for span in spans)]
        ends = [*(span["start"] for span in spans), len(lines)]
        return b"".join(lines[start:end] for start, end in zip(starts, ends))[:-1]

    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        map(remove_spans, encoded_texts, chunks.to_pylist()), pa.binary()
    ).view(pa.string())


def remove_repeated_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Deduplicate multi-line chunks in ``docs``, keeping the first occurrence of each.

    Lines end at LF and are compared exactly. Single repeated lines are kept. With ``drop_emptied``,
    documents that lose all of their text are dropped; those that were already empty are kept.

    Null, empty and single-line texts and rows with a null id are returned unchanged, and texts are
    read in full regardless of length. Rows with the same id and text count as one document and get
    the same result; different texts that share an id are ordered by hash. All other columns are
    preserved, whatever their names, and empty input produces an empty result.
    """
    removals = _group_by_document(
        find_repeated_chunks(docs, compute_line_chunks(docs, config))
    )
    # Only texts with chunks to remove are sent to the Python UDF.
    has_removals = F.col("chunks").isNotNull()
    deduplicated_text = F.arrow_udf(_remove_chunks, "string")(
        F.when(has_removals, F.col("text")), "chunks"
    )
    is_emptied = (
        "aggregate(chunks, 0L, (n, c) -> n + c.end - c.start + 1) > octet_length(text)"
    )

    def apply_removals(keyed_docs: DataFrame) -> DataFrame:
        joined = sparse_join(keyed_docs, removals, how="left")
        if drop_emptied:
            joined = joined.filter(~(has_removals & F.expr(is_emptied)))
        return joined.withColumn("text", F.coalesce(deduplicated_text, "text"))

    return transform_texts(docs, apply_removals)
