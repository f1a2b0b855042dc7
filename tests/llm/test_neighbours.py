"""Tests for permutation-index nearest neighbour search against brute force."""

import numpy as np
import pytest

from boutbook.llm import neighbours
from boutbook.llm.neighbours import (
    SearchParams,
    IndexConfig,
    build_index,
    exact_search,
    footrule,
    tune_search_params,
    find_nearest_neighbours,
    compute_recall,
    search,
)
from boutbook.llm.stages import store
from tests.llm.support import with_conflicting_columns
from tests.support.frames import rows


def make_vectors_df(spark, vectors: list[tuple]):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    return with_conflicting_columns(df)


def compute_expected_neighbours(
    matrix: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    expected = []
    for query in range(0, len(matrix), 20):
        order = np.argsort(-(matrix * matrix[query]).sum(axis=1), kind="stable")
        expected += [
            (query, rank, int(v)) for rank, v in enumerate(order[order != query][:k], 1)
        ]
    return expected


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_recall_is_high_for_unclustered_and_near_duplicate_vectors(spark, lengths):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    matrix[:500] = matrix[0] + 0.01 * rng.normal(size=(500, 24))
    matrix[500:1000] = matrix[500]
    if lengths == "equal":
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, IndexConfig(pivots=48, prefix=32, posts=3))
    result_df = store(search(index, queries_df, block_rows=300))
    exact_df = store(exact_search(vectors_df, queries_df))

    assert index.entries.count() == len(matrix)
    assert sorted(rows(exact_df.drop("score"))) == compute_expected_neighbours(
        matrix, 20
    )
    assert compute_recall(result_df, exact_df) >= 0.95
    actual = sorted(rows(result_df))
    assert [row[:2] for row in actual] == [
        row[:2] for row in compute_expected_neighbours(matrix, 20)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(matrix[q] @ matrix[v]) for q, _, v, score in actual
    )


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_recall_is_high_for_vectors_in_a_narrow_cone(spark, lengths):
    matrix = 3 + np.random.default_rng(4).normal(size=(6000, 64))
    if lengths == "equal":
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = store(make_vectors_df(spark, list(enumerate(matrix.tolist()))))
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"))
    expected = {
        (query, vector) for query, _, vector in compute_expected_neighbours(matrix, 20)
    }
    assert len(
        expected.intersection(rows(result_df.select("query_id", "vec_id")))
    ) >= 0.95 * len(expected)


def test_returns_k_neighbours_when_inverted_lists_are_nearly_empty(spark):
    rng = np.random.default_rng(5)
    matrix = np.vstack(
        [rng.normal(size=(60, 32)), rng.normal(size=(2, 32)).repeat(200, axis=0)]
    )
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = search(
        build_index(vectors_df), vectors_df, effort=SearchParams(probes=1, shortlist=1)
    )
    assert sorted(rows(result_df.groupBy("query_id").count())) == [
        (n, 20) for n in range(len(matrix))
    ]


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors_df = make_vectors_df(spark, [(n, [1.0, 2.0]) for n in range(9)])
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"), k=2)
    assert sorted(rows(result_df)) == [(1, 1, 0, 5.0), (1, 2, 2, 5.0)]


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(61, 24))[np.arange(3000) % 61] + 0.2 * rng.normal(
        size=(3000, 24)
    )
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    assert tune_search_params(build_index(vectors_df), vectors_df, k=20).probes <= 8


def test_footrule_selects_shortlist_for_scoring(spark, monkeypatch):
    matrix = (
        np.random.default_rng(6)
        .normal(size=(2000, 32))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = store(make_vectors_df(spark, list(enumerate(matrix.tolist()))))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    search_params = tune_search_params(index, queries_df, 20)
    expected = {
        (query, vector) for query, _, vector in compute_expected_neighbours(matrix, 20)
    }

    def measure_recall() -> float:
        result_df = search(index, queries_df, effort=search_params).select(
            "query_id", "vec_id"
        )
        return len(expected.intersection(rows(result_df))) / len(expected)

    assert search_params.shortlist < len(matrix) / 10 and measure_recall() >= 0.95
    monkeypatch.setattr(neighbours, "footrule", lambda *args: footrule(*args)[:, ::-1])
    assert measure_recall() < 0.6


@pytest.mark.parametrize(("pivots", "prefix"), [(9, 5), (256, 96), (600, 255)])
def test_footrule_sums_absolute_pivot_rank_differences(pivots, prefix):
    rng = np.random.default_rng(2)
    permutations = np.array([rng.permutation(pivots) for _ in range(30)])
    ranks = np.minimum(np.argsort(permutations), prefix)
    distances = footrule(permutations[:, :prefix], (prefix - ranks).T.astype(np.uint8))
    assert (distances == np.abs(ranks[:, None] - ranks).sum(axis=2)).all()


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [9.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [5.0, 0.0])
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"))
    assert sorted(rows(result_df)) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_searches_vectors_of_different_dimensions_separately(spark):
    vectors_2d = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, 1.0])]
    other_vectors = [
        (20, [1.0, 1.0, 1.0]),
        (21, [1.0, 2.0, 3.0]),
        (40, [9.0]),
        (60, None),
    ]
    vectors_df = make_vectors_df(spark, vectors_2d + other_vectors)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert sorted(rows(result_df)) == [(0, 1, 2, 3.0), (0, 2, 1, 2.0), (20, 1, 21, 6.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    assert rows(find_nearest_neighbours(empty_df, empty_df)) == []
    assert rows(search(build_index(empty_df), empty_df)) == []
