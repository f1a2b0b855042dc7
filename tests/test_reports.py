"""Report tests: business rule edge cases and accuracy of estimates against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from boutbook.errors import EmptyReportError
from boutbook.functions.methods import DECISIONS
from boutbook.functions.numbers import percent
from boutbook.queries import reports, reports_sql
from boutbook.reports import careers, charts, records, submissions
from tests.support.frames import to_multiset, live, rows, fetch_sql_rows

ADA = (1, "Ada", "", "/ada")


def make_career_tables(spark, *outcomes: tuple[str | None, str | None]):
    """Build live tables for a single athlete with one match per (result, method) pair."""
    matches = [(n, 2000 + n, "Cup", method) for n, (_, method) in enumerate(outcomes)]
    return live(
        spark,
        [ADA],
        matches,
        [(1, n, result) for n, (result, _) in enumerate(outcomes)],
    )


def test_percentages_round_half_up_exactly(spark):
    ratios_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for whole, part, rate in rows(ratios_df.select("*", percent("part", "whole"))):
        assert rate == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_finish_rules_exclude_non_finish_methods_by_exact_match(spark):
    methods = [*DECISIONS, "Pts: 2x0", "EBI/OT", "pts: 2x0", "Points ", "", None]
    tables = make_career_tables(spark, *[("W", method) for method in methods])
    assert records.athlete_records(tables).first().subs == 4
    assert submissions.count_finish_wins(tables).first().total_submissions == 3


def test_athlete_records_accepts_custom_finish_rule(spark):
    tables = make_career_tables(
        spark, ("W", "Points"), ("W", "Points"), ("W", "Armbar")
    )
    report_df = records.athlete_records(
        tables, finish_rule=lambda method: F.col(method) == "Points"
    )
    assert report_df.first().subs == 2


def test_reports_only_athletes_with_profile_and_match(spark):
    athletes = [
        ADA,
        (2, "Ada", "", "/b"),
        (3, "Empty", "", ""),
        (4, "Null"),
        (5, "Idle", "", "/i"),
    ]
    performances = [
        (1, 1, "W"),
        (1, 1, "D"),
        (2, 1, "w"),
        (3, 1, "W"),
        (4, 1, "W"),
        (5, 99, "W"),
    ]
    tables = live(spark, athletes, [(1, 2020, "Cup", "DQ")], performances)
    assert sorted(rows(records.athlete_records(tables))) == [
        ("Ada", 1, 1, 0, 2, 50.0, 0.0),
        ("Ada", 2, 0, 0, 1, 0.0, None),
    ]
    assert charts.build_chart_points(tables).filter("id = 2").first().sub_percent == 0


@pytest.mark.parametrize(
    ("wins", "method", "listed"),
    [
        ({"Armbar": 2, "Points": 9}, "Armbar", True),
        ({"Armbar": 2, "Points": 8}, "Armbar", False),
        ({"Armbar": 1, "armbar": 10}, "Armbar", False),
        ({"Points": 11, None: 1}, "Points", False),
        ({"Points": 10, "Armbar": 1}, "Points", True),
        ({"it's \\ 50% ${x}": 11}, "it's \\ 50% ${x}", True),
    ],
)
def test_specialist_thresholds(spark, wins, method, listed):
    tables = make_career_tables(
        spark, *[("W", win_method) for win_method in Counter(wins).elements()]
    )
    assert submissions.specialists(tables, method).count() == listed


def test_common_finish_requires_more_than_forty_matches(spark):
    methods = Counter({"Rare": 40, "b": 41, "C": 42, "Points": 50, None: 50}).elements()
    match_df = make_career_tables(spark, *[("W", method) for method in methods]).match
    assert rows(
        submissions.build_finish_menu(submissions.finish_frequency(match_df))
    ) == [
        ("C", "C (42)", "/submissions?submission=C", 1),
        ("b", "b (41)", "/submissions?submission=b", 2),
    ]


def test_strict_reports_fail_when_empty(spark):
    empty_tables = live(spark)
    for report, source in (
        (records.athlete_records, empty_tables),
        (submissions.specialists, empty_tables),
        (submissions.finish_frequency, empty_tables.match),
    ):
        assert report(source).isEmpty()
        with pytest.raises(EmptyReportError):
            report(source, strict=True)


def test_win_streaks_break_on_null_and_ties_resolve_to_earliest(spark):
    tables = make_career_tables(
        spark, *[(result, "") for result in ["L", "W", "W", None, "W", "W", "D", "W"]]
    )
    assert rows(careers.compute_win_streaks(tables)) == [(1, 2, 2001, 2002, 1)]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_athlete_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_rows = fetch_sql_rows(data_dir, reports_sql.EXACT_ATHLETES_PER_COMPETITION)
    exact = {row[:4]: row[4] for row in exact_rows}
    estimates = rows(reports.approx_athletes_per_competition(spark, data_dir))
    assert to_multiset(row[:4] for row in estimates) == to_multiset(exact)
    assert all(
        abs(row[4] - exact[row[:4]]) <= max(0.05 * exact[row[:4]], 2)
        for row in estimates
    )


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    groups = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, reports_sql.SORTED_MEASURES_BY_DEBUT)
    }
    estimates = rows(reports.approx_record_quantiles(spark, data_dir))
    expected_keys = [(*group, pct) for group in groups for pct in charts.PERCENTILES]
    assert to_multiset(row[:3] for row in estimates) == to_multiset(expected_keys)
    for debut, measure, pct, n, estimate in estimates:
        values = groups[debut, measure]
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert n == len(values)
        assert any(abs(rank - n * pct / 100) <= 0.01 * n + 1 for rank in ranks)


def test_stratified_sample_is_correctly_sized_unbiased_and_deterministic(
    spark, large_dir
):
    points_df = reports.records_chart_data(spark, large_dir)
    population = rows(points_df)
    sample = rows(reports.chart_sample(spark, large_dir))
    assert to_multiset(sample) == to_multiset(
        charts.stratified_sample(points_df.repartition(5))
    )
    for stratum in range(10):
        stratum_points = [
            point for point in population if min(point[5] // 10, 9) == stratum
        ]
        sampled_points = [point for point in sample if point[7] == stratum]
        assert len(
            {point[:7] for point in sampled_points} & set(stratum_points)
        ) == len(sampled_points)
        assert len(sampled_points) == min(len(stratum_points), 200)
        assert {point[8] for point in sampled_points} == {
            len(stratum_points) / len(sampled_points)
        }
        for column in (1, 4):
            low, high = np.percentile(
                [point[column] for point in stratum_points], [30, 70]
            )
            assert low <= np.median([point[column] for point in sampled_points]) <= high
