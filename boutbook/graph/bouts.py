"""Selection and aggregation of bouts: matches between two identified athletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import PLACEHOLDER_NAME
from boutbook.operators.skew import hint_shuffle_join, skew_join
from boutbook.tables import Tables


def find_two_sided_matches(tables: Tables) -> DataFrame:
    """Return matches with exactly two distinct performances, by two different existing athletes.

    Adds ``a_id`` and ``b_id`` (``a_id < b_id``), ``winner_id`` and ``loser_id`` (null unless one won
    and the other lost), and ``drawn``. The match's ``id`` is renamed to ``match_id``.
    """
    performances = tables.performance.select(
        "match_id", "athlete_id", "result"
    ).distinct()
    pairs = (
        performances.groupBy("match_id")
        .agg(
            F.expr("count(*) = 2 AS complete"),
            F.expr("min(athlete_id) AS a_id"),
            F.expr("max(athlete_id) AS b_id"),
            F.expr("max(IF(result = 'W', athlete_id, NULL)) AS won"),
            F.expr("max(IF(result = 'L', athlete_id, NULL)) AS lost"),
            F.expr("count_if(result = 'D') = 2 AS drawn"),
        )
        .filter("complete AND a_id < b_id")
        .selectExpr(
            "match_id",
            "a_id",
            "b_id",
            "IF(lost IS NULL, NULL, won) AS winner_id",
            "IF(won IS NULL, NULL, lost) AS loser_id",
            "drawn",
        )
    )
    bouts = pairs.join(
        hint_shuffle_join(tables.match.withColumnRenamed("id", "match_id")), "match_id"
    )
    for join_key in ("a_id", "b_id"):
        bouts = skew_join(
            bouts,
            hint_shuffle_join(tables.athlete.selectExpr(f"id AS {join_key}")),
            join_key,
        )
    return bouts


def find_bouts(tables: Tables) -> DataFrame:
    """Return two-sided matches, excluding the placeholder athlete as it represents many people."""
    named_athletes = tables.athlete.filter(F.col("name") != PLACEHOLDER_NAME)
    return find_two_sided_matches(tables._replace(athlete=named_athletes))


def filter_decided_bouts(bouts: DataFrame) -> DataFrame:
    return bouts.filter("winner_id IS NOT NULL")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each ``(a_id, b_id)`` pair in both directions as ``(athlete_id, opponent_id)``."""
    return pairs.selectExpr(
        "*", "stack(2, a_id, b_id, b_id, a_id) AS (athlete_id, opponent_id)"
    )


def aggregate_head_to_head(bouts: DataFrame) -> DataFrame:
    """Count ``bouts``, ``wins`` and ``losses`` per ``athlete_id`` and ``opponent_id``."""
    return (
        symmetrize_pairs(bouts)
        .groupBy("athlete_id", "opponent_id")
        .agg(
            F.expr("count(*) AS bouts"),
            F.expr("count_if(winner_id = athlete_id) AS wins"),
            F.expr("count_if(loser_id = athlete_id) AS losses"),
        )
    )


def aggregate_athlete_totals(head_to_head: DataFrame) -> DataFrame:
    """Sum ``aggregate_head_to_head`` output by ``athlete_id`` and count distinct ``opponents``."""
    sums = (F.sum(column).alias(column) for column in ("bouts", "wins", "losses"))
    return head_to_head.groupBy("athlete_id").agg(
        *sums, F.count("*").alias("opponents")
    )
