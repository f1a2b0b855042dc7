"""Scalability tests based on query plans and small datasets."""

import pytest
from pyspark.sql import functions as F

from boutbook.graph import edges, elo
from boutbook.operators import levels, spelling
from boutbook.operators.numbering import number_sorted_rows, number_rows
from boutbook.operators.skew import skew_join
from boutbook.queries import audits, graph, pages, pages_sql, reports, reports_sql
from tests.support.frames import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    to_multiset,
    configured,
    make_df,
    rows,
    get_shuffled_columns,
)

NO_COALESCE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}
SMALL_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(spark, capsys, key_type, how):
    key_expr = f"{key_type}(IF(id % 3 = 0, 7, nullif(id % 500, 1))) AS key"
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS payload"
    )
    totals = facts.groupBy("key").count().filter("key % 2 = 1")
    with configured(spark, SMALL_PARTITIONS_CONF):
        baseline_df, skew_join_df = (
            joined_df.groupBy("key").max(*joined_df.columns[1:])
            for joined_df in (
                facts.join(totals, "key", how),
                skew_join(facts, totals, "key", how),
            )
        )
        assert to_multiset(skew_join_df.collect()) == to_multiset(baseline_df.collect())
        assert "skew=true" in capture_query_plan(skew_join_df, capsys)
        assert "skew=true" not in capture_query_plan(baseline_df, capsys)


def test_high_degree_vertex_edges_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(edges, "EDGES_PER_SHARD", 50)
    monkeypatch.setattr(edges, "EDGES_PER_PARTITION", 500)
    monkeypatch.setattr(edges, "MAX_BROADCAST_EDGES", 0)
    star_edges = spark.range(1, 4001).selectExpr("0L AS src", "id AS dst")
    with edges.laid_out(star_edges) as partitioned:
        joined_df = partitioned.with_source(
            make_df(spark, "id bigint, value int", [(0, 1)])
        )
        assert sorted(rows(joined_df.select("dst"))) == rows(star_edges.select("dst"))
        assert (
            max(to_multiset(partitioned.rows.select(F.spark_partition_id())).values())
            < 1000
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5000, numPartitions=9).filter(
        "id % 7 = 0 AND id NOT BETWEEN 500 AND 2000"
    )
    row_count = df.count()
    with configured(spark, NO_COALESCE_CONF):
        assert sorted(n for _, n in rows(number_rows(df, "n"))) == list(
            range(1, row_count + 1)
        )
        sorted_rows = sorted(
            rows(number_sorted_rows(df, [F.desc("id")], "n", 2**40)), reverse=True
        )
        assert [n for _, n in sorted_rows] == list(range(2**40, 2**40 + row_count))
        assert rows(number_sorted_rows(df.filter("id < 0"), ["id"], "n")) == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            reports.winning_streaks, reports_sql.WINNING_STREAKS, id="streaks"
        ),
        pytest.param(pages.extract_roster, pages_sql.EXTRACT_ROSTER, id="roster"),
    ],
)
def test_ordered_results_are_correct_across_partition_boundaries(
    spark, medium_dir, query, sql
):
    with configured(spark, NO_COALESCE_CONF):
        assert_matches_sql(query(spark, medium_dir), medium_dir, sql)


def test_athlete_records_uses_pushdown_and_avoids_python_udfs(spark, small_dir, capsys):
    plan = capture_query_plan(reports.athlete_records(spark, small_dir), capsys)
    assert "ReadSchema: struct<id:bigint,method:string>" in plan
    assert "Not(EqualTo(url,))" in plan and "partial_count" in plan
    assert not any(node in plan for node in ("Python", "Arrow", "Window", "nickname"))


def test_snapshot_filter_is_pushed_down(spark, small_dir, capsys):
    plan = capture_query_plan(audits.snapshot_match_diff(spark, small_dir), capsys)
    assert "EqualTo(snapshot,2025-04-01)" in plan


def test_pages_are_partially_deduplicated_before_shuffle_and_parsed_once(
    spark, small_dir, capsys
):
    plan = capture_query_plan(pages.extract_match_rows(spark, small_dir), capsys)
    assert "partial_max_by" in plan and plan.count(") MapInArrow") == 1


@pytest.mark.parametrize("query", [reports.weight_class_leaders, reports.chart_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys, query):
    assert (
        capture_query_plan(query(spark, small_dir), capsys).count(") WindowGroupLimit")
        == 2
    )


def test_performances_are_paired_before_athlete_lookup(spark, small_dir, capsys):
    with configured(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffled_columns(
            capture_query_plan(graph.head_to_head(spark, small_dir), capsys)
        )
    assert sum("result#" in columns for columns in shuffles) == 1


def test_fuzzy_join_does_not_shuffle_full_text_with_gap_keys(spark, capsys):
    text = "".join(map(str, range(8000)))
    left_df = make_df(spark, "one string", [(text,)])
    right_df = make_df(spark, "other string", [(text[1:],)])
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = spelling.join_within_one_edit(left_df, right_df)
        key_shuffles = [
            c
            for c in get_shuffled_columns(capture_query_plan(joined_df, capsys))
            if "gap_key" in c
        ]
        assert key_shuffles and not any(
            "one#" in columns or "other#" in columns for columns in key_shuffles
        )
        assert rows(joined_df) == [(text, text[1:], 1)]


def test_only_frontier_is_shuffled_when_too_large_to_broadcast(spark, capsys):
    edge_table = levels.EdgeTable(
        spark.range(1000).selectExpr("id % 100 AS page", "id AS target"), "page"
    )
    frontier = spark.range(10).toDF("page")
    with configured(spark, NO_BROADCAST_CONF):
        outgoing_edges = edge_table.leaving(
            frontier, levels.TraversalProgress(frontier, [10**9])
        )
        plan = capture_query_plan(outgoing_edges, capsys)
        assert "InMemoryTableScan" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
        assert outgoing_edges.count() == 100
    edge_table.close()


def test_elo_season_reads_only_its_starting_ratings_partition(spark, monkeypatch):
    original_play, partitions_read = elo._play, []

    def spy_play(matchups, starting_ratings):
        partitions_read.append(
            {path.split("/")[-2] for path in starting_ratings.inputFiles()}
        )
        return original_play(matchups, starting_ratings)

    monkeypatch.setattr(elo, "_play", spy_play)
    bout_exprs = [
        "int(id) AS year",
        "1L AS a_id",
        "2L AS b_id",
        "1L AS winner_id",
        "false AS drawn",
    ]
    assert elo.elo_by_year(spark.range(2020, 2023).selectExpr(*bout_exprs)).count() == 6
    assert partitions_read == [set(), {"next_season=2021"}, {"next_season=2022"}]
