"""Data quality audits of stored pages: parse failures, crawl gaps and inconsistencies.

``records`` is the output of ``page_records``, and ``rows`` is its valid rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.results import opposite_result
from boutbook.operators.extraction import get_first_row_per_page, filter_valid_rows
from boutbook.operators.skew import skew_join, with_group_size
from boutbook.schemas import MATCH_FIELDS
from boutbook.sources.scratch import materialize, materialize_with_metrics
from boutbook.tables import union_all


def get_parse_outcomes(records: DataFrame) -> DataFrame:
    """Return the parse outcome for each URL. The input column ``stored`` flags URLs with a page."""
    page_stats = records.groupBy("url", "stored", "has_table").agg(
        F.expr("count(row_idx) - count(error) AS good_rows"),
        F.expr("count(error) AS bad_rows"),
        F.expr(
            "min_by(error, row_idx) FILTER (WHERE error IS NOT NULL) AS first_error"
        ),
    )
    outcome_expr = """CASE WHEN NOT stored THEN 'no_page'
                      WHEN NOT has_table THEN 'no_table'
                      WHEN first_error = 'no_tbody' THEN 'no_tbody'
                      WHEN bad_rows > 0 THEN 'row_errors'
                      WHEN good_rows = 0 THEN 'empty'
                      ELSE 'ok' END AS outcome"""
    return page_stats.selectExpr(
        "url", outcome_expr, "good_rows", "bad_rows", "first_error"
    )


def find_malformed_rows(records: DataFrame) -> DataFrame:
    """Return the URL, position and error reason of each malformed row."""
    return records.filter("error IS NOT NULL").selectExpr(
        "url", "bigint(row_idx) AS position", "error AS reason"
    )


def find_match_variants(rows: DataFrame) -> DataFrame:
    """Return each distinct match variant, where it occurs, and how many variants share its id."""
    variant_cols = ["match_id", *MATCH_FIELDS]
    variants = (
        rows.groupBy(*variant_cols, "url")
        .count()
        .groupBy(*variant_cols)
        .agg(
            F.sum("count").alias("sightings"),
            F.count("*").alias("page_count"),
            F.min("url").alias("first_url"),
        )
    )
    return with_group_size(materialize(variants), "match_id", "versions")


def find_gaps(reachable_urls: DataFrame, records: DataFrame) -> DataFrame:
    """Find reachable URLs with no stored page, and stored pages that the crawl never reaches."""
    links = (
        filter_valid_rows(records)
        .filter("opponent_url <> url")
        .select("url", "opponent_url")
    )
    url_occurrences = union_all(
        [
            reachable_urls.select("url", "crawl_round"),
            records.selectExpr("url", "row_idx IS NOT NULL AND error IS NULL AS sound"),
            links.distinct().selectExpr("opponent_url AS url", "true AS link"),
        ]
    )
    url_stats = url_occurrences.groupBy("url").agg(
        F.min("crawl_round").alias("crawl_round"),
        F.expr("count(sound) > 0 AS stored"),
        F.count("link").alias("linked_from"),
        F.count_if("sound").alias("own_rows"),
    )
    return url_stats.filter("stored = (crawl_round IS NULL)").selectExpr(
        "url",
        "IF(stored, 'unreached', 'missing_page') AS gap",
        "crawl_round <=> 0 AS on_roster",
        "linked_from",
        "own_rows",
    )


def find_unconfirmed_listings(records: DataFrame) -> DataFrame:
    """Find listed matches that are missing from, or contradicted by, the linked opponent's page."""
    records = materialize(
        records.select("url", "row_idx", "match_id", "opponent_url", "result", "error")
    )
    rows = filter_valid_rows(records)
    listings = (
        rows.filter("opponent_url <> url").select(
            "url", "match_id", "opponent_url", "result"
        )
    ).distinct()
    opponent_results = rows.groupBy(F.col("url").alias("opponent_url"), "match_id").agg(
        *(F.expr(f"bool_or(result = '{result}') AS shows_{result}") for result in "WLD")
    )
    confirmed_expr = (
        "CASE expected WHEN 'W' THEN shows_W WHEN 'L' THEN shows_L ELSE shows_D END"
    )
    unconfirmed = (
        skew_join(listings, opponent_results, ["opponent_url", "match_id"], "left")
        .withColumn("expected", opposite_result())
        .withColumn("confirmed", F.expr(confirmed_expr))
        .filter("confirmed IS NOT TRUE")
    )
    stored_urls = get_first_row_per_page(records).selectExpr(
        "url AS opponent_url", "true AS stored"
    )
    return skew_join(unconfirmed, stored_urls, "opponent_url", "left").selectExpr(
        *listings.columns,
        """CASE WHEN stored IS NULL THEN 'no_page'
                WHEN confirmed IS NULL THEN 'not_listed'
                ELSE 'result_differs' END AS problem""",
    )


def find_frequent_names(rows: DataFrame, one_in: int = 5000) -> DataFrame:
    """Return exact counts of the opponent names that appear in at least 1 in ``one_in`` rows."""
    name_counts, metrics = materialize_with_metrics(
        rows.groupBy("opponent_name").agg(F.count("*").alias("sightings")),
        rows=F.sum("sightings"),
    )
    return name_counts.withColumn(
        "total_rows", F.lit(metrics["rows"]).cast("bigint")
    ).filter(F.col("sightings") * one_in >= F.col("total_rows"))
