"""Wins and finishes per athlete.

A performance is counted if its athlete and match both exist. Performances are aggregated by athlete
id before names are joined, so even a heavily skewed athlete id shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutbook.functions.methods import FinishRule, is_finish
from boutbook.functions.names import has_profile
from boutbook.functions.numbers import percent
from boutbook.operators.guards import require_rows
from boutbook.operators.skew import hint_shuffle_join, skew_join
from boutbook.schemas import MATCH_FIELDS
from boutbook.tables import Tables

COUNT_COLUMNS = ("wins", "subs", "total_matches")
RECORD_COLUMNS = ("name", "id", *COUNT_COLUMNS, "win_percent", "sub_percent")

# Athlete records count a win with no recorded method as a finish.
FINISH_WIN_CONDITION = "result <=> 'W' AND finish IS NOT FALSE"


def join_match_columns(tables: Tables, *columns: str | Column) -> DataFrame:
    """Inner join performances to their matches, adding the given match columns.

    Tables bucketed at load time are joined without a shuffle. For others, adaptive execution splits
    a skewed match id, provided that the next step doesn't group by it.
    """
    match = tables.match.select(F.col("id").alias("match_id"), *columns)
    return tables.performance.join(hint_shuffle_join(match), "match_id")


def filter_profiled_athletes(athlete: DataFrame) -> DataFrame:
    return athlete.filter(has_profile()).select("id", "name", "url")


def filter_known_athletes(df: DataFrame, athlete: DataFrame) -> DataFrame:
    """Keep rows whose ``athlete_id`` exists in ``athlete``."""
    return df.join(athlete.selectExpr("id AS athlete_id"), "athlete_id", "left_semi")


def build_record_aggregates() -> list[Column]:
    """Build the ``COUNT_COLUMNS`` aggregates for rows with ``result`` and ``finish`` columns."""
    return [
        F.expr("count_if(result = 'W') AS wins"),
        F.expr(f"count_if({FINISH_WIN_CONDITION}) AS subs"),
        F.expr("count(*) AS total_matches"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the percentage of matches won and the percentage of wins that were finishes."""
    return counts.withColumns(
        {
            "win_percent": percent("wins", "total_matches"),
            "sub_percent": percent("subs", "wins"),
        }
    )


def compute_profile_records(
    tables: Tables, finish_rule: FinishRule = is_finish
) -> DataFrame:
    """Compute ``athlete_records`` plus each athlete's ``url`` and ``debut_year``."""
    totals = (
        join_match_columns(tables, "year", finish_rule("method").alias("finish"))
        .groupBy(F.col("athlete_id").alias("id"))
        .agg(*build_record_aggregates(), F.min("year").alias("debut_year"))
    )
    return with_rates(
        totals.join(hint_shuffle_join(filter_profiled_athletes(tables.athlete)), "id")
    )


def athlete_records(
    tables: Tables, strict: bool = False, finish_rule: FinishRule = is_finish
) -> DataFrame:
    """Return the record of every athlete with a profile page and at least one match."""
    report = compute_profile_records(tables, finish_rule).select(*RECORD_COLUMNS)
    return require_rows(report, "the athlete report") if strict else report


def compute_season_records(tables: Tables) -> DataFrame:
    """``COUNTS`` by ``athlete_id`` and known ``year``, whether or not the athlete exists."""
    performances = join_match_columns(
        tables, "year", is_finish().alias("finish")
    ).filter("year IS NOT NULL")
    return performances.groupBy("athlete_id", "year").agg(*build_record_aggregates())


def match_history(tables: Tables) -> DataFrame:
    """Denormalize performances with their athlete and match columns."""
    athletes = tables.athlete.select(
        F.col("id").alias("athlete_id"), "name", has_profile().alias("has_page")
    )
    joined = skew_join(
        join_match_columns(tables, *MATCH_FIELDS), athletes, "athlete_id"
    )
    return joined.withColumn("finish", is_finish()).selectExpr(
        "id AS performance_id",
        "athlete_id",
        "name",
        "match_id",
        *MATCH_FIELDS,
        "result",
        "has_page",
        "result <=> 'W' AS is_win",
        f"{FINISH_WIN_CONDITION} AS is_finish_win",
    )


def _get_record_by_url(tables: Tables, output_column: str) -> DataFrame:
    """Return one record struct per URL, using the highest id when athletes share a URL."""
    record = F.max_by(F.struct("name", *COUNT_COLUMNS, "win_percent"), "id")
    return (
        compute_profile_records(tables).groupBy("url").agg(record.alias(output_column))
    )


def diff_records(old: Tables, new: Tables) -> DataFrame:
    """Return profiles whose record changed, joining on URL since ids may differ between inputs."""
    joined = _get_record_by_url(old, "old").join(
        _get_record_by_url(new, "new"), "url", "full"
    )
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in COUNT_COLUMNS
    )
    diff_exprs = (
        f"{side}.{column} AS {side}_{column}"
        for column in (*COUNT_COLUMNS, "win_percent")
        for side in ("old", "new")
    )
    return joined.filter(f"NOT ({is_unchanged})").selectExpr(
        "url", "coalesce(new.name, old.name) AS name", *diff_exprs
    )


def aggregate_team_records(roster: DataFrame, tables: Tables) -> DataFrame:
    """Sum athlete records by team, taking each profile's team from its last roster entry."""
    members = (
        roster.filter("error IS NULL")
        .groupBy("url")
        .agg(F.max_by("team", "id").alias("team"))
    )
    teams = (
        members.join(_get_record_by_url(tables, "record"), "url", "left")
        .groupBy("team")
        .agg(
            F.count("*").alias("members"),
            F.count("record").alias("with_record"),
            *(
                F.expr(f"coalesce(sum(record.{column}), 0) AS {column}")
                for column in COUNT_COLUMNS
            ),
        )
    )
    return with_rates(teams)
