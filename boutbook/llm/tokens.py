"""Tokenize a corpus using a Hugging Face ``tokenizers`` file."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boutbook.llm import arrays
from boutbook.llm.arrays import Batches
from boutbook.llm.memo import DirectMappedCache, Ragged
from boutbook.llm.stages import store_with_totals
from boutbook.llm.words import WordBatch, encode_utf8

# If this text encodes the same whole as word by word, the tokenizer drops whitespace between words.
_PROBE_TEXT = " One two,  three's\n\n4\tfünf.\r\nsix\vseven\feight "
_WORDS_PER_CALL = 256


class Encoder:
    """Encodes batches of texts, caching token ids per word when the tokenizer allows it.

    The cache is keyed by 64-bit word hash and resets once it exceeds ``max_ids`` token ids.
    """

    def __init__(self, definition: str, max_ids: int = 12_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = np.array_equal(
            self._direct([_PROBE_TEXT])[1], self._direct(_PROBE_TEXT.split())[1]
        )
        self.greatest_id = max(self.tokenizer.get_vocab().values())
        self._words = DirectMappedCache([np.min_scalar_type(self.greatest_id)], max_ids)

    def _direct(self, texts: list[str]) -> Ragged:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return arrays.from_lists(
            pa.array((encoding.ids for encoding in encodings), pa.list_(pa.uint32()))
        )

    def _of_words(self, words: list[str]) -> Ragged:
        """Encode words in space-joined chunks for speed, then map tokens to words by offset."""
        counts, ids = [], []
        for chunk_start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[chunk_start : chunk_start + _WORDS_PER_CALL]
            encoded = self.tokenizer.encode(" ".join(chunk), add_special_tokens=False)
            word_starts = arrays.counts_to_offsets([len(word) + 1 for word in chunk])
            counts.append(
                np.diff(
                    np.searchsorted(
                        [start for start, _ in encoded.offsets], word_starts
                    )
                )
            )
            ids.append(np.array(encoded.ids, np.uint32))
        return arrays.counts_to_offsets(np.concatenate(counts)), np.concatenate(ids)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return per-text offsets and flattened token ids, without adding special tokens."""
        if not self.by_word:
            return self._direct(
                [text.decode(errors="replace") for text in encode_utf8(texts)]
            )
        words = WordBatch(texts)
        ((offsets, ids),) = self._words.get(
            words.hashes,
            lambda misses: [self._of_words(words.passages(misses, misses))],
        )
        return offsets[words.offsets].astype(np.int64), ids


def _get_worker_encoder(broadcast: Broadcast) -> Encoder:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    state = broadcast.value
    if "encoder" not in state:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state["encoder"] = Encoder(state["definition"])
    return state["encoder"]


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, output_col: str
) -> DataFrame:
    """Add the token count of ``text`` (0 if null), without truncation or added special tokens."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def count_tokens(texts: pa.Array) -> pa.Array:
        encoder = _get_worker_encoder(broadcast)
        batches = arrays.split_batches([pa.record_batch({"text": texts})])
        counts = [np.diff(encoder.encode(batch["text"])[0]) for batch in batches]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return docs.withColumn(output_col, F.arrow_udf(count_tokens, "long")("text"))


@dataclass(frozen=True)
class TokenizedCorpus:
    """Materialized ``rows`` of ``doc_id``, ``doc_tokens`` and ``ids`` (packed ``dtype`` bytes).

    Rows are sorted by ``doc_id``. Their ``number`` increases in that order but is not consecutive.
    """

    rows: DataFrame
    dtype: str
    vocabulary: int
    documents: int
    tokens: int


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int
) -> TokenizedCorpus:
    """Tokenize each ``text`` without truncation and append ``eos_token_id``.

    Null texts are treated as empty. The tokenizer file is read on the driver and broadcast to
    the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def get_max_token_id(_: Batches) -> Batches:
        yield pa.record_batch({"id": [_get_worker_encoder(broadcast).greatest_id]})

    # Get the vocabulary size from a worker to avoid loading the tokenizer on the driver.
    max_id_df = docs.sparkSession.range(1, numPartitions=1).mapInArrow(
        get_max_token_id, "id bigint"
    )
    vocab_size = max(max_id_df.first().id, eos_token_id) + 1
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"

    def encode(batches: Batches) -> Batches:
        encoder = _get_worker_encoder(broadcast)
        for batch in arrays.split_batches(batches):
            offsets, ids = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids.astype(dtype), offsets[1:], eos_token_id)
            ids = arrays.to_binary(offsets + np.arange(len(offsets)), ids_with_eos)
            doc_columns = {
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets) + 1,
            }
            yield pa.record_batch({**doc_columns, "ids": ids})
            pa.default_memory_pool().release_unused()

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    texts = texts.orderBy("doc_id", F.xxhash64("text"))
    encoded = texts.mapInArrow(encode, "doc_id bigint, doc_tokens bigint, ids binary")
    numbered = encoded.withColumn("number", F.monotonically_increasing_id())
    rows, totals = store_with_totals(numbered, documents="1", tokens="doc_tokens")
    broadcast.destroy()
    return TokenizedCorpus(rows, dtype, vocab_size, **totals)
