"""Tests for per-task tokenization and hashing, and for the join prefilter."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boutbook.llm import arrays
from boutbook.llm.stages import Sieve, sparse_join
from boutbook.llm.words import (
    CASE_SENSITIVE_TABLE,
    ALPHANUMERIC_TABLE,
    LOWERCASE_TABLE,
    WordBatch,
)
from tests.llm.support import words_of
from tests.support.frames import to_multiset

TEXTS = st.lists(
    st.none() | st.text("aAb1é🥋\0-_ \t\n\x1c\x85", max_size=60), max_size=6
)
TOKENIZATION_MODES = {
    "as written": (CASE_SENSITIVE_TABLE, {}),
    "lower-cased": (LOWERCASE_TABLE, {"lower": True}),
    "letters": (
        ALPHANUMERIC_TABLE,
        {"lower": True, "pattern": r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"},
    ),
}


@pytest.mark.parametrize("name", TOKENIZATION_MODES)
@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_are_consistent(name, texts):
    translation_table, options = TOKENIZATION_MODES[name]
    words = WordBatch(pa.array(texts, pa.string()), translation_table)
    expected = [words_of(t, **options) for t in texts]
    indices = np.arange(len(words.starts))
    actual = words.passages(indices, indices)
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_permutations_of_long_words_hash_differently():
    word = "ab"
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    variants = [word, word[::-1], word[8:] + word[:8], word + "\0"]
    assert len(set(WordBatch(pa.array(variants)).hashes)) == len(variants)


def test_split_batches_preserves_rows_and_limits_batch_size():
    batch = pa.record_batch({"text": ["x" * 30, None, "y" * 500, "", *["z" * 30] * 20]})
    slices = list(arrays.split_batches([batch, batch.slice(0, 0)], size=100))
    assert pa.Table.from_batches(slices) == pa.table(batch)
    assert max(map(len, slices)) <= 5


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("max_words", [4, Sieve.MAX_WORDS])
def test_sparse_join_matches_regular_join_even_with_saturated_prefilter(
    spark, monkeypatch, how, max_words
):
    monkeypatch.setattr(Sieve, "MAX_WORDS", max_words)
    left_df = spark.range(3000).selectExpr("nullif(id, 7) AS key", "id AS payload")
    right_df = spark.range(0, 4000, 9).selectExpr("id AS key", "-id AS note")
    assert to_multiset(sparse_join(left_df, right_df, ["key"], how)) == to_multiset(
        left_df.join(right_df, "key", how)
    )


def test_prefilter_has_few_false_positives_and_agrees_in_spark_and_python(spark):
    hashes_df = spark.range(50_000).select("id", F.xxhash64("id").alias("key"))
    prefilter = Sieve.of(hashes_df.filter("id < 1000"), F.col("key"))
    candidate_ids = (
        hashes_df.filter(prefilter.condition(hashes_df, F.col("key")))
        .toArrow()["id"]
        .to_pylist()
    )
    assert (
        candidate_ids
        == prefilter.passes(np.asarray(hashes_df.toArrow()["key"])).tolist()
    )
    assert candidate_ids[:1000] == list(range(1000)) and len(candidate_ids) < 1050
