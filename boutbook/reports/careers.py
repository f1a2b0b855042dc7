"""Athlete career reports. Matches have no date, only a year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutbook.functions.numbers import percent
from boutbook.operators.numbering import number_checkpointed_rows, number_sorted_rows
from boutbook.operators.skew import skew_join
from boutbook.reports.records import (
    filter_known_athletes,
    filter_profiled_athletes,
    compute_season_records,
    join_match_columns,
)
from boutbook.tables import Tables


def compute_career_seasons(tables: Tables) -> DataFrame:
    """Return each athlete's seasons with running totals, windowed over one row per year."""
    career_window = "OVER (PARTITION BY athlete_id ORDER BY year)"
    seasons = filter_known_athletes(
        compute_season_records(tables), tables.athlete
    ).selectExpr(
        "athlete_id",
        "year",
        "total_matches",
        "wins",
        "subs",
        f"sum(total_matches) {career_window} AS career_matches",
        f"sum(wins) {career_window} AS career_wins",
        f"bigint(year) - lag(year) {career_window} - 1 AS years_off",
    )
    win_rate = percent("career_wins", "career_matches").alias("career_win_percent")
    return seasons.select(F.expr("* EXCEPT (years_off)"), win_rate, "years_off")


def compute_win_streaks(tables: Tables) -> DataFrame:
    """Compute each athlete's longest win streak (the earliest on ties) and current streak.

    A window partitioned by athlete would sort all of the placeholder athlete's matches in one task.
    Instead, this uses gaps-and-islands over one distributed sort: number all performances, then
    only the wins. The difference between the two row numbers identifies a streak.
    """
    performances = join_match_columns(tables, "year").filter(
        "year IS NOT NULL AND athlete_id IS NOT NULL"
    )
    sort_keys = ["athlete_id", "year", "match_id", "id"]
    timeline = number_sorted_rows(
        performances.selectExpr(*sort_keys, "result = 'W' AS won"),
        sort_keys,
        "position",
    )
    streaks = (
        number_checkpointed_rows(timeline.filter("won"), "win_no")
        .groupBy("athlete_id", F.expr("position - win_no"))
        .agg(
            F.count("*").alias("length"),
            F.min("year").alias("from_year"),
            F.max("year").alias("to_year"),
            F.max("position").alias("ends_at"),
        )
    )
    streak_summary = streaks.groupBy("athlete_id").agg(
        F.expr("max(struct(length, -ends_at, from_year, to_year)) AS longest"),
        F.expr("max(struct(ends_at, length)) AS latest"),
    )
    last_positions = timeline.groupBy("athlete_id").agg(
        F.max("position").alias("last_position")
    )
    known_athletes = filter_known_athletes(last_positions, tables.athlete)
    return known_athletes.join(streak_summary, "athlete_id", "left").selectExpr(
        "athlete_id",
        "coalesce(longest.length, 0) AS longest_streak",
        "longest.from_year",
        "longest.to_year",
        "IF(latest.ends_at = last_position, latest.length, 0) AS current_streak",
    )


def rank_weight_class_leaders(tables: Tables, top_n: int = 10) -> DataFrame:
    """Rank the top athletes with a profile in each year and weight class by titles, then wins.

    Spark applies the top-N limit within each task before shuffling by year and weight class.
    """
    totals = (
        join_match_columns(tables, "year", "weight", F.expr("stage = 'F' AS is_final"))
        .filter("year IS NOT NULL AND weight IS NOT NULL")
        .groupBy("year", "weight", "athlete_id")
        .agg(
            F.expr("count_if(result = 'W' AND is_final) AS titles"),
            F.expr("count_if(result = 'W') AS wins"),
            F.expr("count(*) AS total_matches"),
        )
        .filter("wins > 0")
    )
    names = filter_profiled_athletes(tables.athlete).selectExpr(
        "id AS athlete_id", "name"
    )
    rank_window = Window.partitionBy("year", "weight").orderBy(
        F.desc("titles"), F.desc("wins"), "total_matches", "athlete_id"
    )
    ranked = skew_join(totals, names, "athlete_id").withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(f"place <= {top_n:d}").select(
        "year",
        "weight",
        "place",
        "athlete_id",
        "name",
        "titles",
        "wins",
        "total_matches",
    )
