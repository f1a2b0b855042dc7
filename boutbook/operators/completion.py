"""Backfill the missing performance of matches that have only one.

A linked opponent's performance comes from their own page. If that page was not crawled, the
opponent can still be identified from the page that was.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import IDENTITY_COLUMNS, has_profile
from boutbook.functions.numbers import to_integer
from boutbook.functions.results import opposite_result
from boutbook.operators.crawl import build_identity_index, with_opponent_identity
from boutbook.operators.numbering import number_sorted_rows
from boutbook.operators.skew import skew_join
from boutbook.tables import Tables


def _find_unpaired_performances(live: Tables) -> DataFrame:
    """Return the performance and athlete ``url`` of each existing single-performance match."""
    by_match = live.performance.groupBy("match_id")
    performance_counts = by_match.agg(F.count("*").alias("n"), F.max("id").alias("id"))
    match_ids = live.match.selectExpr("id AS match_id")
    unpaired_ids = performance_counts.filter("n = 1").join(
        match_ids, "match_id", "left_semi"
    )
    unpaired = live.performance.join(unpaired_ids, "id", "left_semi")
    profiles = live.athlete.filter(has_profile()).selectExpr("id AS athlete_id", "url")
    return skew_join(unpaired, profiles, "athlete_id", "left")


def _get_listed_opponents(rows: DataFrame) -> DataFrame:
    """Return one opponent identity per page and match; ``several`` flags multiple opponents."""
    opponent = F.struct(*IDENTITY_COLUMNS)
    return (
        with_opponent_identity(rows)
        .groupBy("url", to_integer("match_id").alias("match_id"))
        .agg(F.min(opponent).alias("low"), F.max(opponent).alias("high"))
        .selectExpr("url", "match_id", "low.*", "low <> high AS several")
    )


def classify_unpaired_performances(live: Tables, rows: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to each unpaired performance, using the stored pages' valid rows.

    The first matching outcome applies: 'not_listed' if the match is not on the athlete's own page,
    'ambiguous' if that page lists multiple opponents, 'self', 'no_athlete' if no athlete has the
    opponent's identity, otherwise 'completed'. ``opponent_id`` is that identity's highest id.
    """
    unpaired = _find_unpaired_performances(live)
    with_opponents = skew_join(
        unpaired, _get_listed_opponents(rows), ["match_id", "url"], "left"
    )
    identity_index = build_identity_index(live.athlete).withColumnRenamed(
        "id", "opponent_id"
    )
    outcome = """CASE WHEN several IS NULL THEN 'not_listed' WHEN several THEN 'ambiguous'
                      WHEN key_kind = 'url' AND key_value = url THEN 'self'
                      WHEN opponent_id IS NULL THEN 'no_athlete' ELSE 'completed' END AS outcome"""
    resolved = skew_join(with_opponents, identity_index, IDENTITY_COLUMNS, "left")
    return resolved.selectExpr("id", "match_id", "result", "opponent_id", outcome)


def build_missing_performances(classified: DataFrame, first_id: int) -> DataFrame:
    """Build opponent performances for 'completed' matches, assigning ids in ``match_id`` order."""
    performances = classified.filter("outcome = 'completed'").withColumn(
        "result", opposite_result()
    )
    performances = performances.selectExpr(
        "opponent_id AS athlete_id", "match_id", "result"
    )
    return number_sorted_rows(performances, ["match_id"], "id", first_id)
