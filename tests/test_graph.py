"""Tests that compare graph jobs with reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from boutbook.errors import ConvergenceError
from boutbook.graph import edges, fixed_point, rankings, reach, rivals
from boutbook.graph.bouts import (
    filter_decided_bouts,
    find_bouts,
    find_two_sided_matches,
)
from boutbook.graph.brackets import compute_placings, rebuild_brackets
from boutbook.graph.circuits import find_circuits
from boutbook.graph.elo import elo_by_year
from boutbook.queries import graph
from boutbook.queries.graph_sql import BOUTS
from boutbook.sources.catalog import read_live_tables
from tests.support.frames import (
    to_multiset,
    make_tables_from_results,
    live,
    rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request, monkeypatch) -> str:
    if request.param == "awkward_dir":
        # Lower the thresholds so this small graph takes the code path for large, skewed graphs.
        monkeypatch.setattr(edges, "MAX_BROADCAST_EDGES", 0)
        monkeypatch.setattr(edges, "EDGES_PER_SHARD", 12)
    return request.getfixturevalue(request.param)


def read_match_results(data_dir: str) -> list[tuple[int, int]]:
    return [
        (winner, a + b - winner)
        for _, _, a, b, winner, _ in fetch_sql_rows(data_dir, BOUTS)
        if winner is not None
    ]


def build_win_matrix(results) -> tuple[list[int], np.ndarray]:
    ids = sorted({athlete for pair in results for athlete in pair})
    index_by_id = {athlete: n for n, athlete in enumerate(ids)}
    wins = np.zeros((len(ids), len(ids)))
    for winner, loser in results:
        wins[index_by_id[winner], index_by_id[loser]] += 1
    return ids, wins


def assert_strengths_match(result, ids, wins, expected, tolerance) -> None:
    actual = sorted(rows(result))
    assert [row[:3] for row in actual] == list(
        zip(ids, wins.sum(axis=1), wins.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(expected, rel=tolerance)


def test_prestige_matches_exact_pagerank_solution(spark, data_dir):
    ids, wins = build_win_matrix(read_match_results(data_dir))
    n, losses = len(ids), wins.sum(axis=0)
    transition_matrix = np.where(losses > 0, wins / np.maximum(losses, 1), 1 / n)
    expected = np.linalg.solve(np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15))
    assert_strengths_match(
        graph.win_graph_rank(spark, data_dir), ids, wins, expected, 1e-3
    )


def fit_strengths_newton(wins: np.ndarray) -> np.ndarray:
    log_strengths = np.zeros(len(wins))
    for _ in range(40):
        win_prob = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        prior_win_prob = 1 / (1 + np.exp(-log_strengths))
        gradient = (
            (wins - (wins + wins.T) * win_prob).sum(axis=1) + 1 - 2 * prior_win_prob
        )
        variance = (wins + wins.T) * win_prob * (1 - win_prob)
        hessian = (
            np.diag(variance.sum(axis=1) + 2 * prior_win_prob * (1 - prior_win_prob))
            - variance
        )
        step = np.linalg.solve(hessian, gradient)
        log_strengths += step / max(1, np.abs(step).max())
    assert np.abs(gradient).max() < 1e-8
    return np.exp(log_strengths)


def test_strengths_match_bradley_terry_map_estimate(spark, data_dir):
    ids, wins = build_win_matrix(read_match_results(data_dir))
    assert_strengths_match(
        graph.paired_strengths(spark, data_dir),
        ids,
        wins,
        fit_strengths_newton(wins),
        1e-2,
    )


def test_strengths_converge_when_rematches_dominate_prior(spark):
    results = (
        [(1, 2)] * 600 + [(2, 1)] * 200 + [(1, 3), (2, 3), (3, 4)] + [(5, 6)] * 500
    )
    ids, wins = build_win_matrix(results)
    fitted = rankings.strengths(find_bouts(make_tables_from_results(spark, results)))
    assert_strengths_match(fitted, ids, wins, fit_strengths_newton(wins), 1e-2)


def test_non_convergence_raises_error(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        rankings.strengths(
            find_bouts(make_tables_from_results(spark, [(1, 2)] * 9 + [(2, 3)]))
        )


def test_elo_ratings_match_reference_implementation(spark, data_dir):
    seasons = defaultdict(lambda: defaultdict(list))
    for _, year, a, b, winner, is_draw in fetch_sql_rows(data_dir, BOUTS):
        if year is not None and (is_draw or winner is not None):
            for athlete, opponent in ((a, b), (b, a)):
                seasons[year][athlete].append(
                    (opponent, 0.5 if is_draw else winner == athlete)
                )
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for year, season in sorted(seasons.items()):
        prev_ratings = ratings.copy()
        for athlete, bouts in season.items():
            residual = sum(
                score
                - 1
                / (1 + 10 ** ((prev_ratings[opponent] - prev_ratings[athlete]) / 400))
                for opponent, score in bouts
            )
            ratings[athlete] += 32 * min(1, 10 / len(bouts)) * residual
            expected[athlete, year] = pytest.approx(
                (len(bouts), prev_ratings[athlete], ratings[athlete]), abs=1e-9
            )
    actual = rows(graph.yearly_elo_ratings(spark, data_dir))
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_long_chain_across_partitions_is_one_connected_component(spark):
    tables = make_tables_from_results(
        spark, [(n, n + 1) for n in range(300)] + [(1000, 1001)]
    )
    actual = reach.connected_components(
        tables.athlete, find_bouts(tables).repartition(7)
    )
    assert to_multiset(actual.drop("athlete_id")) == Counter(
        {(0, 301): 301, (1000, 2): 2}
    )


def test_circuits_have_high_modularity(spark, medium_dir):
    pairs = {(a, b) for _, _, a, b, _, _ in fetch_sql_rows(medium_dir, BOUTS)}
    degrees = Counter(athlete for pair in pairs for athlete in pair)
    actual = rows(graph.athlete_circuits(spark, medium_dir))
    circuit_by_athlete = {row[0]: row[2] for row in actual}
    members = defaultdict(list)
    for athlete, circuit_id in circuit_by_athlete.items():
        members[circuit_id].append(athlete)
    assert to_multiset(row[:2] for row in actual) == to_multiset(degrees.items())
    assert all(
        row[2:] == (min(members[row[2]]), len(members[row[2]])) for row in actual
    )
    internal_edge_fraction = sum(
        circuit_by_athlete[a] == circuit_by_athlete[b] for a, b in pairs
    ) / len(pairs)
    null_model_fraction = sum(
        (sum(map(degrees.get, group)) / 2 / len(pairs)) ** 2
        for group in members.values()
    )
    assert internal_edge_fraction - null_model_fraction >= 0.7


def test_circuits_recover_planted_communities_regardless_of_partitioning(spark):
    cliques = [
        pair
        for start_id in (0, 10, 20)
        for pair in combinations(range(start_id, start_id + 6), 2)
    ]
    bouts = find_bouts(
        make_tables_from_results(spark, [*cliques, (0, 10), (11, 20), (50, 51)])
    )
    for num_partitions in (1, 5):
        actual = find_circuits(bouts.repartition(num_partitions))
        assert all(
            row.circuit_id == row.athlete_id // 10 * 10 for row in actual.collect()
        )


def test_similar_schedules_excludes_pairs_sharing_only_high_degree_opponents(spark):
    results = [
        (n, opponent)
        for n in range(100)
        for opponent in (-1, -2, 1000 + n, 2000 + n, 3000 + n)
    ]
    results += [(100, opponent) for opponent in (-1, -2, 1000, 2000, 9000)]
    actual = rivals.similar_schedules(
        find_bouts(make_tables_from_results(spark, results))
    )
    assert sorted(rows(actual)) == [(-2, -1, 101, 1.0), (0, 100, 4, 4 / 6)]


def test_bracket_links_winners_to_next_match_and_assigns_placings(spark):
    results = [
        ("R1", 1, 0),
        ("R1", 0, 9),
        ("R2", 1, 8),
        ("R3", 1, 0),
        ("QF", 1, 5),
        ("QF", 2, 6),
        ("SF", 1, 2),
        ("SF", 3, 4),
        ("3RD", 4, 2),
        ("F", 3, 1),
        ("EXH", 1, 3),
    ]
    tables = live(
        spark,
        [(0, "Unknown"), *((n, f"athlete {n}") for n in range(1, 10))],
        [(n, 2020, "Cup", "", stage, "ABS") for n, (stage, _, _) in enumerate(results)]
        + [(99, 2021, "Cup", "", "SF", "ABS")],
        [
            (pair[side], n, "WL"[side])
            for n, (_, *pair) in enumerate(results)
            for side in (0, 1)
        ]
        + [(3, 99, "W"), (5, 99, "L")],
    )
    columns = [
        "match_id",
        "next_match_id",
        "champion_id",
        "winner_place",
        "loser_place",
    ]
    brackets = rebuild_brackets(tables)
    placings = compute_placings(brackets, tables.athlete).filter("year = 2020")
    assert rows(
        placings.filter("athlete_id = 1").selectExpr("sum(wins)", "sum(losses)")
    ) == [(6, 1)]
    place_by_athlete = dict(
        rows(placings.filter("bracket_id IS NOT NULL").select("athlete_id", "place"))
    )
    assert place_by_athlete == {3: 1, 1: 2, 4: 3, 2: 4, 5: 5, 6: 5, 8: None, 9: None}
    assert sorted(rows(brackets.select(*columns))) == [
        (0, 2, 3, None, None),
        (1, None, None, None, None),
        (2, 3, 3, None, None),
        (3, 4, 3, None, None),
        (4, 6, 3, None, 5),
        (5, 6, 3, None, 5),
        (6, 9, 3, None, None),
        (7, 9, 3, None, None),
        (8, None, 3, 3, 4),
        (9, None, 3, 1, 2),
        (10, None, None, None, None),
        (99, None, None, None, 3),
    ]


def test_brackets_preserve_matches_flag_inconsistencies_and_have_one_champion(
    spark, data_dir
):
    tables = read_live_tables(spark, data_dir)
    brackets = rebuild_brackets(tables)
    assert to_multiset(brackets.select("match_id")) == to_multiset(
        filter_decided_bouts(find_two_sided_matches(tables)).select("match_id")
    )
    assert max(to_multiset(brackets.select("next_match_id").dropna()).values()) <= 2
    statuses = {status for (status,) in rows(brackets.select("status"))}
    assert statuses >= {
        "sound",
        "no_knockout",
        "no_tournament",
        "repeated_stage",
        "after_defeat",
    }
    champions = compute_placings(brackets, tables.athlete).filter("place = 1")
    assert set(to_multiset(champions.select("bracket_id")).values()) == {1}
    assert champions.filter("losses > 0").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        rankings.prestige,
        rankings.strengths,
        elo_by_year,
        find_circuits,
        rivals.similar_schedules,
    ],
)
def test_empty_input_returns_no_rows(spark, job):
    assert rows(job(find_bouts(live(spark, [(1, "Idle")])))) == []
