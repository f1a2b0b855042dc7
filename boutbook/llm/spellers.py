"""Adapters for lossless tokenizers, where each token maps to a byte range of the input."""

import os
from collections.abc import Iterable
from itertools import chain, count
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from boutbook.llm import arrays
from boutbook.llm.memo import Ragged


class TokenizerAdapter(Protocol):
    spellings: list[bytes]

    def encode(self, texts: list[str]) -> Ragged:
        """Encode each text with a leading space, treating special token strings as plain text."""


def _to_ragged(sequences: Iterable[list[int]]) -> Ragged:
    sequences = list(sequences)
    offsets = arrays.counts_to_offsets(
        np.fromiter(map(len, sequences), np.int64, len(sequences))
    )
    return offsets, np.fromiter(chain.from_iterable(sequences), np.uint32, offsets[-1])


class ByteLevelBpeAdapter:
    """Adapter for a byte-level BPE tokenizer in the ``tokenizers`` library format."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Visible Latin-1 bytes map to themselves; the rest map to code points starting at 256.
        extra_code_points = count(256)
        code_points = (
            b if chr(b).isprintable() and b != ord(" ") else next(extra_code_points)
            for b in range(256)
        )
        char_to_byte = {
            chr(code_point): bytes([byte])
            for byte, code_point in enumerate(code_points)
        }
        vocabulary = self._tokenizer.get_vocab()
        self.spellings = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            self.spellings[token_id] = b"".join(
                char_to_byte.get(char) or char.encode() for char in token
            )

    def encode(self, texts: list[str]) -> Ragged:
        prefixed_texts = [" " + text for text in texts]
        encodings = self._tokenizer.encode_batch_fast(
            prefixed_texts, add_special_tokens=False
        )
        return _to_ragged(encoding.ids for encoding in encodings)


class SentencePieceAdapter:
    """Adapter for a SentencePiece model that adds the leading space itself."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        self.spellings = [
            self._spelling(token_id) for token_id in range(self._model.get_piece_size())
        ]

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> Ragged:
        return _to_ragged(self._model.encode(texts, num_threads=1))


def load_tokenizer(definition: bytes) -> TokenizerAdapter:
    """Load a tokenizer from the contents of a JSON file or a SentencePiece model file."""
    return (
        ByteLevelBpeAdapter if definition.startswith(b"{") else SentencePieceAdapter
    )(definition)
