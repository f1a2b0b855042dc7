"""Model tests: accuracy on held-out seasons and small cases with known results."""

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boutbook.graph.bouts import find_bouts
from boutbook.models import aliases, outcomes, styles, vocabulary
from boutbook.operators.spelling import join_within_one_edit
from boutbook.queries import models
from boutbook.queries.common_sql import FINISH_CONDITION, match_history_sql
from boutbook.queries.graph_sql import BOUTS
from boutbook.sources.catalog import read_live_tables
from tests.support.by_hand import edit_distance
from tests.support.frames import (
    to_multiset,
    make_tables_from_results,
    make_df,
    live,
    rows,
    fetch_sql_rows,
)

FINISH_WINS_SQL = f"""
SELECT id, method, year FROM {match_history_sql()} WHERE url <> '' AND result = 'W' AND {FINISH_CONDITION}"""


def log_loss(y_true: np.ndarray, y_prob) -> float:
    return -np.mean(np.log(np.where(y_true, y_prob, 1 - y_prob)))


def area_under_roc(y_true: np.ndarray, y_prob: np.ndarray) -> float:
    ranks = pd.Series(y_prob).rank().to_numpy()
    n_pos = y_true.sum()
    return (
        (ranks[y_true].sum() - n_pos * (n_pos + 1) / 2) / n_pos / (len(y_true) - n_pos)
    )


def test_winner_predictions_are_accurate_on_held_out_seasons(spark, medium_dir):
    predictions = rows(models.predict_bout_winner(spark, medium_dir))
    expected_sql = f"""SELECT match_id, year, a_id, b_id, winner_id = a_id FROM ({BOUTS})
                   WHERE year >= 2022 AND winner_id IS NOT NULL"""
    assert to_multiset(row[:5] for row in predictions) == to_multiset(
        fetch_sql_rows(medium_dir, expected_sql)
    )
    y_true, y_prob = (
        np.array([row[column] for row in predictions]) for column in (4, 5)
    )
    assert log_loss(y_true, y_prob) < 0.65 and area_under_roc(y_true, y_prob) >= 0.68


def test_predictions_do_not_leak_same_year_or_future_results(spark, small_dir):
    bouts_df = find_bouts(read_live_tables(spark, small_dir))
    flipped_df = bouts_df.withColumns(
        {
            "winner_id": F.expr("IF(year >= 2023, loser_id, winner_id)"),
            "loser_id": F.expr("IF(year >= 2023, winner_id, loser_id)"),
        }
    )
    original_predictions, flipped_predictions = (
        to_multiset(outcomes.predict_winners(df).where("year <= 2023").drop("a_won"))
        for df in (bouts_df, flipped_df)
    )
    assert original_predictions and original_predictions == flipped_predictions


def test_finish_predictions_outperform_base_rate(spark, large_dir):
    predictions = rows(models.predict_finish(spark, large_dir))
    labels_sql = (
        f"SELECT id, {FINISH_CONDITION} FROM db_match WHERE method IS NOT NULL AND year"
    )
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        fetch_sql_rows(large_dir, f"{labels_sql} >= 2022")
    )
    base_rate = np.mean(
        [
            is_finish
            for _, is_finish in fetch_sql_rows(large_dir, f"{labels_sql} < 2022")
        ]
    )
    y_true, y_prob = (
        np.array([row[column] for row in predictions]) for column in (1, 2)
    )
    assert area_under_roc(y_true, y_prob) >= 0.56
    assert log_loss(y_true, y_prob) < log_loss(y_true, base_rate)


def test_predictions_default_to_even_odds_without_training_data(spark):
    tables = live(
        spark, [(1, "A"), (2, "B")], [(1, 2024, None, "DQ")], [(1, 1, "W"), (2, 1, "L")]
    )
    assert outcomes.predict_winners(find_bouts(tables)).first().p_a_wins == 0.5
    assert outcomes.predict_finishes(tables.match).first().p_finish == 0.5
    assert (
        styles.cluster_styles(tables).isEmpty()
        and styles.recommend_finishes(tables).isEmpty()
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_style_clusters_are_compact_with_exact_centroid_distances(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    wins = pd.DataFrame(
        fetch_sql_rows(data_dir, FINISH_WINS_SQL), columns=["id", "method", "year"]
    )
    counts = pd.crosstab(wins.id, wins.method).loc[
        lambda table: table.sum(axis=1) >= 10
    ]
    actual = sorted(rows(models.style_clusters(spark, data_dir)))
    assert [row[:2] for row in actual] == list(counts.sum(axis=1).items())
    features = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels, distances = (np.array([row[column] for row in actual]) for column in (2, 3))
    centroids = {k: features[labels == k].mean(axis=0) for k in set(labels)}
    centroid_distances = {
        k: np.linalg.norm(features - centroid, axis=1)
        for k, centroid in centroids.items()
    }
    assert set(labels) <= set(range(5))
    assert distances == pytest.approx(
        [centroid_distances[k][i] for i, k in enumerate(labels)], abs=1e-9
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    assert (distances**2).sum() <= 0.7 * ((features - features.mean(0)) ** 2).sum()


def test_style_clustering_uses_all_methods_at_high_cardinality(spark):
    # Both groups share 120 frequent methods and differ only in 200 rare methods each.
    wins = [(a, f"Common {m}") for a in range(6) for m in range(120) for _ in range(2)]
    wins += [(a, f"School {a % 2} {m}") for a in range(6) for m in range(200)]
    tables = live(
        spark,
        [(a, "A", "", f"/{a}") for a in range(6)],
        [(n, 2020, "Cup", method) for n, (_, method) in enumerate(wins)],
        [(a, n, "W") for n, (a, _) in enumerate(wins)],
    )
    actual = rows(styles.cluster_styles(tables, styles=2))
    assert len({(a % 2, style) for a, _, style, _ in actual}) == 2
    assert [row[3] for row in actual] == pytest.approx([0] * 6, abs=1e-9)


def test_style_clustering_handles_fewer_athletes_than_clusters(spark):
    tables = make_tables_from_results(spark, [(1, 3), (2, 3)] * 10)
    assert sorted(rows(styles.cluster_styles(tables))) == [
        (1, 10, 0, 0.0),
        (2, 10, 0, 0.0),
    ]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_recommendations_are_unseen_and_outperform_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train_counts = defaultdict(Counter)
    holdout = set()
    for athlete_id, method, year in fetch_sql_rows(
        data_dir, f"{FINISH_WINS_SQL} AND year IS NOT NULL"
    ):
        if year < 2022:
            train_counts[athlete_id][method] += 1
        else:
            holdout.add((athlete_id, method))
    athletes_per_method = Counter(
        method for methods in train_counts.values() for method in methods
    )
    ranked_methods = sorted(
        athletes_per_method, key=lambda method: (-athletes_per_method[method], method)
    )
    unseen = {
        a: [m for m in ranked_methods if m not in train_counts[a]]
        for a in train_counts
        if train_counts[a].total() >= 5
    }
    baseline = [(a, rank, m) for a in unseen for rank, m in enumerate(unseen[a][:3], 1)]
    actual = rows(models.recommend_submissions(spark, data_dir))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in baseline
    )
    assert len({(a, m) for a, _, m in actual if m in unseen[a]}) == len(actual)
    if folder == "large_dir":
        hits, baseline_hits = (
            sum((a, m) in holdout for a, _, m in r) for r in (actual, baseline)
        )
        assert hits > 1.1 * baseline_hits


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark):
    words = [""]
    for _ in range(4):
        words += [word + letter for word in words for letter in "a🥋b"]
    words_df = make_df(spark, "text string", [(word,) for word in words])
    pairs = {
        (left, right, edit_distance(left, right))
        for left in set(words)
        for right in set(words)
    }
    actual_df = join_within_one_edit(words_df.toDF("one"), words_df.toDF("other"))
    assert to_multiset(actual_df) == to_multiset(pair for pair in pairs if pair[2] <= 1)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_name_candidates_match_brute_force_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    unlinked, profiles = [], []
    for athlete_id, name, url in fetch_sql_rows(
        data_dir, "SELECT id, name, url FROM db_athlete"
    ):
        base_chars = (
            c
            for c in unicodedata.normalize("NFKD", name)
            if unicodedata.category(c)[0] != "M"
        )
        normalized_name = " ".join("".join(base_chars).lower().split())
        if normalized_name not in ("", "unknown"):
            (profiles if url else unlinked).append((athlete_id, name, normalized_name))
    pairs = [
        (a_id, b_id, a_name, b_name, distance)
        for a_id, a_name, a_key in unlinked
        for b_id, b_name, b_key in profiles
        if len(set(a_key) ^ set(b_key)) <= 2
        and (distance := edit_distance(a_key, b_key)) <= 1
    ]
    candidate_counts = Counter(pair[0] for pair in pairs)
    expected = to_multiset((*pair, candidate_counts[pair[0]]) for pair in pairs)
    assert (
        expected
        and to_multiset(models.unlinked_name_candidates(spark, data_dir)) == expected
    )


def test_alias_resolution_requires_evidence_beyond_name_match(spark):
    # Synthetic athletes; IDs above 10 have a profile.
    ids_by_name = {
        "Zoë Tal": (1, 11),
        "Ira Moss": (2, 12),
        "Lev Orn": (3, 13),
        "Kim Aho": (4, 14, 15),
    }
    ids_by_name["Uma Rix"] = (5, 16)
    athletes = [
        (i, name, "", f"/{i}" if i > 10 else "")
        for name in ids_by_name
        for i in ids_by_name[name]
    ]
    bouts = [
        *[(athlete_id, 50, 2020, "70KG") for athlete_id in (1, 4, 14, 15)],
        (11, 50, 2021, "70 kg"),
        (2, 12, 2020, "70KG"),
        (3, 50, 2001, "57KG"),
        (13, 51, 2020, "95KG"),
    ]
    tables = live(
        spark,
        [*athletes, (50, "Rival"), (51, "Other")],
        [
            (n, year, "Cup", "", "F", weight)
            for n, (_, _, year, weight) in enumerate(bouts)
        ],
        [
            (bout[side], n, "WL"[side])
            for n, bout in enumerate(bouts)
            for side in (0, 1)
        ],
    )
    decisions_df = aliases.resolve_aliases(tables).select(
        "unlinked_id", "profile_id", "decision"
    )
    assert sorted(rows(decisions_df)) == [
        (1, 11, "same"),
        (2, 12, "different"),
        (3, 13, "different"),
        (4, 14, "uncertain"),
        (4, 15, "uncertain"),
        (5, 16, "uncertain"),
    ]


def test_spellings_typos_and_variations_map_to_canonical_technique(spark):
    expected = {
        "Armbar": ("Armbar", None, "arm lock"),
        " ARM\N{NO-BREAK SPACE}bar": ("Armbar", None, "arm lock"),
        "Armbor": ("Armbar", None, "arm lock"),
        "Flying armbar": ("Armbar", "flying", "arm lock"),
        "Triangle": ("Triangle", None, "choke"),
        "Arm triangle": ("Arm triangle", None, "choke"),
        "Toe hold": ("Toe hold", None, "leg lock"),
        "Twister": ("Twister", None, "spine lock"),
        "Sly armbar": ("Armbar", "sly", "arm lock"),
        "Sly triangle": ("Triangle", "sly", "choke"),
        "Sly toe hold": ("Toe hold", "sly", "leg lock"),
        "Sly twister": ("Twister", "sly", "spine lock"),
        "Rolling clé": ("Clé", "rolling", "other finish"),
        "RNC": ("Rear naked choke", None, "choke"),
        "Rear naked choke": ("Rear naked choke", None, "choke"),
        "Heel hook": ("Heel hook", None, "leg lock"),
        "Inside heel hook": ("Heel hook", "inside", "leg lock"),
        "Draw": ("Draw", None, "decision"),
        "Forfeit": ("Forfeit", None, "stoppage"),
        "pts: 4x2": ("Points", None, "decision"),
        "Pendulum choke": ("Pendulum choke", None, "choke"),
        "DQ": ("Disqualification", None, "stoppage"),
        "---": ("Unknown", None, "unknown"),
        None: ("Unknown", None, "unknown"),
    }
    methods_df = make_df(
        spark, "method string", [(m,) for m in [*expected, *["Armbar"] * 20]]
    )
    vocabulary_df = vocabulary.build_method_vocabulary(methods_df)
    actual = rows(vocabulary_df.select("method", "technique", "variation", "family"))
    assert to_multiset(actual) == to_multiset(
        (method, *labels) for method, labels in expected.items()
    )
    totals_df = vocabulary.count_techniques(vocabulary_df).where("technique = 'Armbar'")
    assert rows(totals_df) == [("arm lock", "Armbar", 25, 5, 2)]


def test_rare_methods_do_not_reclassify_common_technique_as_variation(spark):
    rare_methods = [
        f"{prefix}{base}"
        for base in ("crush", "drag", "twist", "pin")
        for prefix in ("", "Arm ")
    ]
    methods_df = make_df(
        spark,
        "method string",
        [(m,) for m in ["Arm triangle", "Triangle"] * 500 + rare_methods],
    )
    vocabulary_df = vocabulary.build_method_vocabulary(methods_df).where(
        "method = 'Arm triangle'"
    )
    assert rows(vocabulary_df.select("technique", "variation")) == [
        ("Arm triangle", None)
    ]
