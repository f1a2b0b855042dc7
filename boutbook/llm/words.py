"""Tokenize batches of texts and compute 64-bit hashes of words and n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from boutbook.llm.arrays import splitmix64, counts_to_offsets, concat_ranges

SPACE = ord(" ")


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Tokenization modes, defined as byte translation tables that map word separators to spaces.
CASE_SENSITIVE_TABLE = _make_separator_table(b"\t\n\v\f\r")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = _make_separator_table(
    bytes(b for b in range(128) if not chr(b).isalnum())
).lower()

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    heads = blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(heads + lengths.astype(np.uint64) * 0x9E3779B97F4A7C15)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(1, counts)
    tails = (
        blocks[starts[span_ids] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(tails ^ splitmix64(offsets)), counts_to_offsets(counts)[:-1]
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int, seed: int = 0) -> np.ndarray:
    """Hash the n-gram of ``hashes`` starting at each position. Different seeds give independent hashes."""
    combined = np.zeros(len(hashes), np.uint64)
    multipliers = (
        splitmix64(np.arange(min(ngram_size, len(hashes))) + ((seed + 1) << 32)) | 1
    )
    for shift, multiplier in enumerate(multipliers):
        combined[: len(hashes) - shift] += hashes[shift:] * multiplier
    return splitmix64(combined)


class WordBatch:
    """A batch of tokenized texts, with words indexed from 0 across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains ``counts[t]`` words, starting at
    index ``offsets[t]``.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
    ):
        encoded_texts = encode_utf8(texts)
        self.data = b" ".join([b"", *encoded_texts, b""]).translate(translation_table)
        self.in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        text_starts = counts_to_offsets([len(text) + 1 for text in encoded_texts])
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def shingles(self, ngram_size: int, seed: int = 0) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams that run past a text's end are invalid."""
        return hash_ngrams(self.hashes, ngram_size, seed).view(np.int64)

    def passages(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> list[str]:
        """Return the space-separated text of each inclusive range of word indices."""
        spans = zip(
            self.starts[first_indices].tolist(), self.ends[last_indices].tolist()
        )
        return [self.data[start:end].decode(errors="replace") for start, end in spans]
