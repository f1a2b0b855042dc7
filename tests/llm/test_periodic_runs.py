"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import tracemalloc
from itertools import product
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boutbook.llm.periodic_runs import (
    RepetitionConfig,
    collapse_periodic_runs,
    find_periodic_runs,
)
from boutbook.llm.suffix_tree import SuffixTree
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_words, words_of
from tests.support.frames import to_multiset, rows


def compute_expected_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, period, length) for each run, using the smallest period for each span."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(period, len(words) + 1):
            if pos == len(words) or words[pos] != words[pos - period]:
                if pos - start >= max(min_words, min_repeats * period):
                    periods.setdefault((start, pos - start), period)
                start = pos - period + 1
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def compute_expected_collapsed_words(words: list[str], runs: list[tuple]) -> list[str]:
    removed = {
        pos
        for start, period, length in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed]


def generate_fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_tree_sorts_suffixes_and_computes_common_prefix_lengths(symbols):
    tree = SuffixTree(np.array(symbols, int))
    positions = range(len(symbols) + 1)
    assert tree.visits.argsort().tolist() == sorted(
        positions, key=lambda pos: symbols[pos:]
    )
    pairs = list(product(positions, repeat=2))
    expected = [len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert tree.common_prefix(*np.array(pairs).T).tolist() == expected


def test_finds_all_runs_in_short_binary_sequences():
    for symbols in [*product((0, 1), repeat=9), generate_fibonacci_word(400)]:
        actual = find_periodic_runs(np.array(symbols), RepetitionConfig(1, 2))
        assert list(map(tuple, actual)) == compute_expected_runs(symbols, 1, 2)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 24)
        )
    ),
    st.integers(1, 9),
    st.integers(2, 5),
)
def test_finds_runs_near_minimum_length_in_any_rotation(
    run_specs, min_words, min_repeats
):
    symbols = [
        symbol
        for pattern, length in run_specs
        for symbol in (pattern * length)[:length]
    ]
    actual = find_periodic_runs(
        np.array(symbols, int), RepetitionConfig(min_words, min_repeats)
    )
    assert list(map(tuple, actual)) == compute_expected_runs(
        symbols, min_words, min_repeats
    )


def test_peak_memory_per_word_is_bounded_for_long_text():
    symbols = np.array(generate_fibonacci_word(20_000) + [2] * 6)
    tracemalloc.start()
    try:
        assert find_periodic_runs(symbols, RepetitionConfig()).tolist() == [
            [20_000, 1, 6]
        ]
        assert tracemalloc.get_traced_memory()[1] < 500 * len(symbols)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "repetition", [RepetitionConfig(), RepetitionConfig(12, 2), RepetitionConfig(1, 3)]
)
def test_edge_cases_and_nested_runs_match_brute_force(spark, repetition):
    rng = Random(5)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(generate_words(rng, n, 2))
        for n in range(0, 300, 7)
    ]
    for period, extra in product((1, 2, 3, 7, 40), (-1, 0, 1)):
        run_words = (generate_words(rng, period) * 7)[: max(6, 4 * period) + extra]
        texts += [
            " ".join(run_words),
            " ".join([*generate_words(rng, 3), *run_words, *generate_words(rng, 2)]),
        ]
    texts += [
        *EDGE_CASE_TEXTS,
        ("a " * 7 + "b ") * 5,
        "a A " * 3,
        "é 🥋 " * 4,
        "x y " * 4 + "z y " * 4,
    ]
    docs = [*enumerate(texts), (None, "na " * 8), (3, "na " * 8), (3, "na " * 8)]
    expected = []
    for doc_id, text in docs:
        words = words_of(text)
        runs = compute_expected_runs(words, repetition.min_words, repetition.min_turns)
        collapsed = compute_expected_collapsed_words(words, runs)
        expected.append(
            (
                doc_id,
                len(words),
                len(words) - len(collapsed),
                tuple(runs),
                " ".join(collapsed),
            )
        )
    actual = [
        (*counts, tuple(tuple(run.values()) for run in runs), text)
        for *counts, runs, text in rows(
            collapse_periodic_runs(make_corpus_df(spark, docs), repetition)
        )
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_collapses_very_long_runs_in_subquadratic_time(spark):
    pattern = " ".join(generate_words(Random(6), 20_000))
    docs = [
        (1, "ha " * 150_000),
        (2, f"once {pattern} {pattern} {pattern} {pattern} up"),
    ]
    assert sorted(rows(collapse_periodic_runs(make_corpus_df(spark, docs)))) == [
        (1, 150_000, 149_999, [{"start": 0, "period": 1, "length": 150_000}], "ha"),
        (
            2,
            80_002,
            60_000,
            [{"start": 1, "period": 20_000, "length": 80_000}],
            f"once {pattern} up",
        ),
    ]


def test_avoids_shuffle_and_handles_empty_input(spark, small_dir):
    collapsed_df = collapse_periodic_runs(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert (
        "Exchange" not in collapsed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(collapse_periodic_runs(make_corpus_df(spark, []))) == []
    assert rows(collapse_periodic_runs(make_corpus_df(spark, [(1, None)]))) == [
        (1, 0, 0, [], "")
    ]


def test_config_rejects_fewer_than_two_repeats():
    with pytest.raises(ValueError, match="at least twice"):
        RepetitionConfig(min_turns=1)
