"""Tests that shard search prunes low-scoring documents and still returns the exact top k."""

import numpy as np
import pytest

from boutbook.llm import arrays, lexical_index
from boutbook.llm.lexical_index import (
    DOCUMENT_BITS,
    LAST_DOCUMENT,
    Bm25,
    Postings,
    ShardIndex,
)

VOCABULARY_SIZE = 2000


def generate_multilingual_docs(
    count: int, min_length: int, max_length: int
) -> list[np.ndarray]:
    """Generate documents of language-specific terms plus one term from the full vocabulary."""
    rng = np.random.default_rng(count)
    languages = rng.integers(4, size=count)
    lengths = rng.integers(min_length, max_length, count)
    return [
        np.r_[
            60 * language + rng.integers(60, size=length), rng.integers(VOCABULARY_SIZE)
        ]
        for language, length in zip(languages, lengths)
    ]


def build_index_and_expected_scores(
    docs: list[np.ndarray], idf: float
) -> tuple[Postings, ShardIndex, np.ndarray]:
    """Return the postings (used as queries), their index and brute-force scores for all pairs."""
    postings = Postings(
        arrays.counts_to_offsets(list(map(len, docs))), np.concatenate(docs)
    )
    bm25 = Bm25(np.full(VOCABULARY_SIZE, idf), postings.lengths.mean(), b=0)
    impacts = np.zeros((len(docs), VOCABULARY_SIZE))
    impacts[arrays.offsets_to_row_indices(postings.offsets), postings.terms] = (
        bm25.impacts(postings)
    )
    return (
        postings,
        ShardIndex.of(postings, bm25),
        (np.sign(impacts) @ impacts.T).astype(np.int64),
    )


@pytest.mark.parametrize("idf", [1, 20])
def test_search_matches_brute_force_with_duplicates_rare_terms_and_large_scores(idf):
    docs = generate_multilingual_docs(900, 0, 80)
    docs += [docs[7]] * 300 + [np.array([1999])] * 3 + [np.arange(1999)]
    postings, index, scores = build_index_and_expected_scores(docs, idf)
    doc_mask = np.arange(len(docs)) % 5 > 0
    matches = scores[:, doc_mask] << DOCUMENT_BITS | LAST_DOCUMENT - np.flatnonzero(
        doc_mask
    )
    for k in (1, 6, 400, 5000):
        actual = index.search(postings.offsets, postings.terms, doc_mask, k)
        assert np.array_equal(np.sort(actual), np.sort(matches)[:, -k:])
        assert np.array_equal(actual[:, 0], actual.min(axis=1))


def test_search_prunes_documents_that_cannot_reach_top_k(monkeypatch):
    docs = [np.r_[doc, 1999] for doc in generate_multilingual_docs(3000, 40, 60)]
    postings, index, scores = build_index_and_expected_scores(docs, 1)
    original_best = lexical_index._best
    scored_counts = []

    def best_spy(candidate_scores: np.ndarray, *args) -> np.ndarray:
        scored_counts.append(np.count_nonzero(candidate_scores))
        return original_best(candidate_scores, *args)

    monkeypatch.setattr(lexical_index, "_best", best_spy)
    actual = index.search(postings.offsets, postings.terms, np.ones(len(docs), bool), 4)
    assert np.array_equal(np.sort(actual) >> DOCUMENT_BITS, np.sort(scores)[:, -4:])
    assert scores.all() and sum(scored_counts) < scores.size / 2
