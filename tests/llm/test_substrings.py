"""Tests for passage deduplication against a brute-force sliding-window reference."""

from itertools import product
from random import Random

import numpy as np
import pytest

from boutbook.llm import substrings
from boutbook.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_words, words_of
from tests.support.frames import to_multiset, rows


def compute_expected_substring_dedup(
    docs: list[tuple], window_size: int
) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]

    min_doc_ids, expected = {}, []
    for doc_id, text in docs:
        for ngram in get_ngrams(words_of(text)) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in docs:
        words, removed = words_of(text), set()
        for pos, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(pos, pos + window_size))
        deduped = " ".join(word for pos, word in enumerate(words) if pos not in removed)
        expected.append((doc_id, len(words), len(removed), deduped))
    return expected


def test_difference_cover_aligns_any_two_positions_within_one_period():
    cover = DifferenceCover()
    offsets = np.arange(cover.period)
    for i, j in product(offsets, repeat=2):
        assert (cover.holds(i + offsets) & cover.holds(j + offsets)).any()
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))


def test_removes_only_full_window_matches_at_any_offset(spark):
    rng, docs = Random(1), []
    for length, original_offset, duplicate_offset in product(
        (12, 13), range(7), range(7)
    ):
        passage = generate_words(rng, length, 10**9)
        for padding in (original_offset, duplicate_offset):
            words = (
                generate_words(rng, padding, 10**9)
                + passage
                + generate_words(rng, padding % 2, 10**9)
            )
            docs.append((len(docs), " ".join(words)))
    result_df = remove_repeated_passages(make_corpus_df(spark, docs)).drop("removed")
    assert to_multiset(result_df) == to_multiset(
        compute_expected_substring_dedup(docs, 13)
    )
    assert sum(n_removed for _, _, n_removed, _ in rows(result_df)) == 49 * 13


@pytest.mark.parametrize(
    ("window", "cover"), [(13, DifferenceCover()), (5, DifferenceCover(3, (0, 1)))]
)
def test_edge_cases_and_random_repeats_match_brute_force(
    spark, monkeypatch, window, cover
):
    monkeypatch.setattr(substrings, "_MIN_BUCKET_BYTES", 2000)
    monkeypatch.setattr(substrings, "_SLICE_BYTES", 3000)
    rng = Random(2)
    long_text = generate_words(rng, 60_000)
    common = " ".join(generate_words(rng, 30))
    texts = [
        rng.choice([" ", "\n", " \t"]).join(generate_words(rng, n, 2))
        for n in range(0, 200, 3)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a " * 40,
        "a " * 14,
        "A " * 14,
        f"{common} b " * 2,
        *[common] * 40,
    ]
    texts += [" ".join(long_text), " ".join(long_text[-20:]), " ".join(long_text[:13])]
    rng.shuffle(texts)
    docs = [(3 * i - 50, text) for i, text in enumerate(texts)]
    docs += [
        (None, common),
        (-(2**63), "x " * 30),
        (2**63 - 1, "x " * 13),
        (1, common),
        *docs[:9],
    ]
    result_df = remove_repeated_passages(make_corpus_df(spark, docs), window, cover)
    assert to_multiset(result_df.drop("removed")) == to_multiset(
        compute_expected_substring_dedup(docs, window)
    )


def test_reports_removed_spans(spark):
    passage = " ".join(generate_words(Random(3), 15))
    result_df = remove_repeated_passages(
        make_corpus_df(spark, [(1, passage), (2, f"a {passage} b {passage}")])
    )
    assert sorted(rows(result_df.select("doc_id", "removed", "text"))) == [
        (1, [], passage),
        (2, [{"start": 1, "end": 16}, {"start": 17, "end": 32}], "a b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(make_corpus_df(spark, []))) == []
