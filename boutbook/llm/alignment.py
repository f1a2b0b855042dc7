"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

Each text is first tokenized in full by both tokenizers, A and B. Where both produce a token that
starts with a space at the same byte offset, the preceding tokens also share an end offset. These
anchors split the two id sequences into roughly word-sized windows. Each window is aligned once and
then cached, keyed by its two id sequences.

Every offset at which both an A and a B token end closes a group and links those two tokens. Texts
are never shuffled; only the per-task link counts are.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.memo import DirectMappedCache, Ragged
from boutbook.llm.spellers import TokenizerAdapter, load_tokenizer
from boutbook.llm.stages import store
from boutbook.llm.words import SPACE, hash_spans, encode_utf8

_PACKED_COLUMNS = ("a_ids", "a_ends", "b_ids", "b_ends")
_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, "
    + ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
)
# Bytes that never start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXTS = ["One", "two,  three's\n", "40", "fünf.\tsix", "(7) "]
_LINK_BUFFER_SIZE = 1 << 21


def _find_word_starts(data: bytes) -> np.ndarray:
    """Return the offsets of single spaces that precede a word."""
    codes = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(codes[1:-1] == SPACE) + 1
    return spaces[(codes[spaces - 1] != SPACE) & _IS_WORD_START_BYTE[codes[spaces + 1]]]


def _encodes_by_word(speller: TokenizerAdapter) -> bool:
    """Check that no token spans a word start and per-word encoding matches full-text encoding."""
    if any(
        len(_find_word_starts(token))
        for token in speller.spellings
        if b" " in token[1:]
    ):
        return False
    return np.array_equal(
        speller.encode([" ".join(_PROBE_TEXTS)])[1], speller.encode(_PROBE_TEXTS)[1]
    )


def _take_rows(ragged: Ragged, rows: np.ndarray) -> Ragged:
    offsets, values = ragged
    counts = offsets[rows + 1] - offsets[rows]
    return (
        arrays.counts_to_offsets(counts),
        values[arrays.concat_ranges(offsets[rows], counts)],
    )


def _find_shared_offsets(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return a mask for each array of byte offsets, marking the offsets present in both."""
    counts = np.zeros(max(left.max(initial=0), right.max(initial=0)) + 1, np.uint8)
    counts[left] = 1
    counts[right] += 1
    return [counts[left] == 2, counts[right] == 2]


class Aligner:
    """Tokenizes and aligns batches of texts, using bounded word and window caches.

    Both caches are keyed by a 64-bit hash.
    """

    def __init__(self, definitions: list[bytes], max_values: int = 1 << 24):
        self._spellers = [load_tokenizer(definition) for definition in definitions]
        self._spellings = [
            pa.array(tokenizer.spellings, pa.binary()) for tokenizer in self._spellers
        ]
        self._sizes = [
            np.asarray(pc.binary_length(vocab), np.int64) for vocab in self._spellings
        ]
        self._spaced = [
            np.asarray(pc.starts_with(vocab, " ")) for vocab in self._spellings
        ]
        self._by_word = all(map(_encodes_by_word, self._spellers))
        self.vocabulary = max(map(len, self._spellings))
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._words = DirectMappedCache([self.dtype] * 2, max_values)
        self._windows = DirectMappedCache([np.uint8] * 2, max_values)

    def tokenize(self, texts: pa.Array) -> list[Ragged]:
        """Return the A and B ids of each space-prefixed text; empty unless both round-trip."""
        prefixed = [content and b" " + content for content in encode_utf8(texts)]
        data = b"".join(prefixed)
        text_offsets = arrays.counts_to_offsets(list(map(len, prefixed)))
        word_offsets = arrays.distinct(
            np.r_[text_offsets, _find_word_starts(data if self._by_word else b"")]
        )

        def encode_words(cache_misses: np.ndarray) -> list[Ragged]:
            spans = zip(
                word_offsets[cache_misses].tolist(),
                word_offsets[cache_misses + 1].tolist(),
            )
            words = [
                data[start + 1 : end].decode(errors="replace") for start, end in spans
            ]
            return [tokenizer.encode(words) for tokenizer in self._spellers]

        word_encodings = self._words.get(
            hash_spans(data, word_offsets[:-1], word_offsets[1:]), encode_words
        )
        encodings = [
            (offsets[np.searchsorted(word_offsets, text_offsets)], ids)
            for offsets, ids in word_encodings
        ]
        is_lossless, expected = np.ones(len(prefixed), bool), pa.array(
            prefixed, pa.binary()
        )
        for (offsets, ids), vocab in zip(encodings, self._spellings):
            is_lossless &= np.asarray(
                pc.equal(arrays.concat_binary_rows(offsets, vocab.take(ids)), expected)
            )
        return [
            (
                arrays.counts_to_offsets(np.diff(offsets) * is_lossless),
                ids[is_lossless.repeat(np.diff(offsets))],
            )
            for offsets, ids in encodings
        ]

    def _anchors(self, token_ids: list[np.ndarray]) -> list[np.ndarray]:
        """Return the window offsets into the A and B id sequences."""
        candidates, byte_offsets = [], []
        for ids, token_lengths, has_leading_space in zip(
            token_ids, self._sizes, self._spaced
        ):
            candidates.append(np.flatnonzero(has_leading_space.take(ids)))
            byte_offsets.append(
                arrays.counts_to_offsets(token_lengths.take(ids))[candidates[-1]]
            )
        matches = zip(token_ids, candidates, _find_shared_offsets(*byte_offsets))
        return [
            np.r_[indices[is_shared], len(ids)] for ids, indices, is_shared in matches
        ]

    def group_ends(self, token_ids: list[np.ndarray]) -> list[np.ndarray]:
        """Return masks over the A and B ids from ``tokenize``, with 1 at each group's last token."""
        windows = list(zip(self._anchors(token_ids), token_ids))

        def align_windows(cache_misses: np.ndarray) -> list[Ragged]:
            offsets, ids = zip(*(_take_rows(side, cache_misses) for side in windows))
            ends = (
                np.cumsum(token_lengths.take(side_ids))
                for token_lengths, side_ids in zip(self._sizes, ids)
            )
            return list(zip(offsets, _find_shared_offsets(*ends)))

        a_hashes, b_hashes = (
            hash_spans(
                ids.tobytes(), offsets[:-1] * ids.itemsize, offsets[1:] * ids.itemsize
            )
            for offsets, ids in windows
        )
        return [
            ends
            for _, ends in self._windows.get(
                arrays.splitmix64(a_hashes) + b_hashes, align_windows
            )
        ]


def _pack_bits(offsets: np.ndarray, flags: np.ndarray) -> pa.Array:
    spans = zip(offsets.tolist(), offsets[1:].tolist())
    return pa.array(
        [np.packbits(flags[start:end]).tobytes() for start, end in spans], pa.binary()
    )


class _TokenizedBatch:
    """One tokenizer's output for a batch of aligned rows, with batch-wide token and group indices.

    Row ``r`` starts at ``offsets[r]`` in ``ids``, and its first group is ``groups[r]``. Group
    ``g`` starts at ``cuts[g]`` in ``ids``.
    """

    def __init__(self, ids: pa.Array, ends: pa.Array, dtype: str):
        self.offsets, self.ids = arrays.from_binary(ids, dtype)
        rows = zip(ends.to_pylist(), np.diff(self.offsets).tolist())
        flags = [
            np.unpackbits(np.frombuffer(bits, np.uint8), count=count)
            for bits, count in rows
        ]
        self.cuts = np.flatnonzero(
            np.concatenate([np.ones(1, np.uint8), *flags]).view(bool)
        )
        self.groups = np.searchsorted(self.cuts, self.offsets)


def _unpack_alignments(
    dtype: str, *columns: pa.Array
) -> Iterator[tuple[_TokenizedBatch, _TokenizedBatch]]:
    for batch in arrays.split_batches(
        [pa.record_batch(list(columns), _PACKED_COLUMNS)], "a_ids", 1 << 18
    ):
        yield _TokenizedBatch(*batch.columns[:2], dtype), _TokenizedBatch(
            *batch.columns[2:], dtype
        )


def _encode_links(a: _TokenizedBatch, b: _TokenizedBatch) -> np.ndarray:
    """Pack the two token ids of each link into a single 64-bit integer."""
    return a.ids[a.cuts[1:] - 1].astype(np.int64) << 32 | b.ids[b.cuts[1:] - 1]


def _count_links(dtype: str, batches: Batches) -> Batches:
    def aggregate_links(links: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = map(
            np.asarray, pc.value_counts(pa.chunked_array(links)).flatten()
        )
        return pa.record_batch(
            {"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "count": counts}
        )

    buffer = []
    for batch in batches:
        buffer += (
            _encode_links(a, b) for a, b in _unpack_alignments(dtype, *batch.columns)
        )
        if sum(map(len, buffer)) > _LINK_BUFFER_SIZE:
            yield aggregate_links(buffer)
            buffer = []
    if buffer:
        yield aggregate_links(buffer)


def _compute_digests(
    labels: pa.Array, a: _TokenizedBatch, b: _TokenizedBatch
) -> list[str]:
    """Return the SHA-256 digest of each row's serialized groups.

    ``labels`` lists all ids three times: suffixed with a comma, then a pipe, then a semicolon.
    """
    group_sizes = np.column_stack([np.diff(a.cuts), np.diff(b.cuts)])
    codes = np.empty(len(a.ids) + len(b.ids), np.int32)
    for side_index, (side, other_offsets) in enumerate(
        [(a, b.cuts[:-1]), (b, a.cuts[1:])]
    ):
        side_codes = side.ids.astype(np.int32)
        side_codes[side.cuts[1:] - 1] += (side_index + 1) * (len(labels) // 3)
        codes[
            np.arange(len(side_codes))
            + np.repeat(other_offsets, group_sizes[:, side_index])
        ] = side_codes
    serialized = arrays.concat_binary_rows(
        a.offsets + b.offsets, labels.take(codes)
    ).to_pylist()
    return [
        hashlib.sha256(groups[:-1]).hexdigest() if groups else ""
        for groups in serialized
    ]


@dataclass(frozen=True)
class AlignedCorpus:
    """Materialized ``rows`` of ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and the packed alignment.

    ``a_ids`` and ``b_ids`` are binary-encoded arrays of ``dtype``. ``a_ends`` and ``b_ends`` are
    bitmaps with one bit per token, most significant first, set where a group ends. Methods that
    return a Column read these four columns.
    """

    rows: DataFrame
    dtype: str
    vocabulary: int

    def _column(self, batch_fn, return_type: str) -> Column:
        dtype = self.dtype

        def evaluate(*columns: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [batch_fn(a, b) for a, b in _unpack_alignments(dtype, *columns)]
            )

        return F.arrow_udf(evaluate, return_type)(*_PACKED_COLUMNS)

    def groups(self) -> Column:
        """Return each document's groups in order, as structs of ``a`` and ``b`` token ids."""

        def build_groups(a: _TokenizedBatch, b: _TokenizedBatch) -> pa.Array:
            ids = [
                arrays.to_lists(side.cuts, side.ids.astype(np.int32)) for side in (a, b)
            ]
            return arrays.to_lists(
                a.groups, pa.StructArray.from_arrays(ids, ["a", "b"])
            )

        return self._column(build_groups, "array<struct<a: array<int>, b: array<int>>>")

    def groups_digest(self) -> Column:
        """Return the SHA-256 of each document's groups as ``a1,a2|b1;a3|b2,b3``, or '' if none."""
        labels = pa.array(
            [
                b"%d%c" % (i, delimiter)
                for delimiter in b",|;"
                for i in range(self.vocabulary)
            ]
        )
        return self._column(
            lambda a, b: pa.array(_compute_digests(labels, a, b), pa.string()), "string"
        )

    def link_counts(self) -> DataFrame:
        """The ``count`` of links between each ``a_id`` and each ``b_id`` in the whole corpus."""
        schema = "a_id bigint, b_id bigint, count bigint"
        partial_counts = self.rows.select(*_PACKED_COLUMNS).mapInArrow(
            partial(_count_links, self.dtype), schema
        )
        return partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))

    def link_scores(self) -> Column:
        """Return a struct that scores each document's links by their corpus-wide frequency.

        Out of ``n_links`` links, ``n_best`` have the highest count for their B id across all A ids,
        including ties. ``count_sum`` is the sum of the counts of all the document's links.

        In a linked pair, one token is a suffix of the other. The number of pairs is therefore at
        most twice the vocabularies' size in bytes, regardless of corpus size, so they are safe to
        broadcast.
        """
        a_ids, b_ids, counts = map(
            np.asarray, store(self.link_counts()).toArrow().columns
        )
        max_counts = np.zeros(self.vocabulary, np.int64)
        np.maximum.at(max_counts, b_ids, counts)
        lookup = (a_ids << 32 | b_ids, counts == max_counts[b_ids], counts)
        broadcast_lookup = self.rows.sparkSession.sparkContext.broadcast(
            (pd.Index(lookup[0]), *lookup[1:])
        )

        def score_links(a: _TokenizedBatch, b: _TokenizedBatch) -> pa.Array:
            pairs, *scores = broadcast_lookup.value
            indices = pairs.get_indexer(_encode_links(a, b))
            sums = [
                np.diff(arrays.counts_to_offsets(score[indices])[a.groups])
                for score in scores
            ]
            names = ["n_links", "n_best", "count_sum"]
            return pa.StructArray.from_arrays([np.diff(a.groups), *sums], names)

        return self._column(
            score_links, "n_links bigint, n_best bigint, count_sum bigint"
        )


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> AlignedCorpus:
    """Encode each full ``text``, prefixed with a space, with two tokenizers and align the results.

    Each file is a byte-level BPE for ``tokenizers`` or a SentencePiece model. It is read on the
    driver and broadcast to the executors. No special tokens are added, and special token strings
    in the input are treated as plain text.

    Returns one row per row of ``docs``. A row has no tokens if its text is null or empty, or if
    either tokenizer fails to round-trip it exactly. Texts are never truncated. Duplicate rows and
    rows with a null id are aligned and counted like any other. Other columns are ignored, and
    empty input produces an empty result.
    """
    definitions = [Path(file).read_bytes() for file in (a_file, b_file)]
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definitions": definitions}
    )

    def align_partition(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so the aligner's caches are reused too.
        state = broadcast_state.value
        if "aligner" not in state:
            state["aligner"] = Aligner(state["definitions"])
        for batch in arrays.split_batches(batches, size=1 << 19):
            a, b = state["aligner"].tokenize(batch["text"])
            a_ends, b_ends = state["aligner"].group_ends([a[1], b[1]])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": np.diff(a[0]),
                    "n_b": np.diff(b[0]),
                    "n_groups": np.diff(arrays.counts_to_offsets(a_ends)[a[0]]),
                    "a_ids": arrays.to_binary(*a),
                    "a_ends": _pack_bits(a[0], a_ends),
                    "b_ids": arrays.to_binary(*b),
                    "b_ends": _pack_bits(b[0], b_ends),
                }
            )

    aligner = Aligner(definitions)
    rows = store(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            align_partition, _ALIGNMENT_SCHEMA
        )
    )
    return AlignedCorpus(rows, aligner.dtype.str, aligner.vocabulary)
