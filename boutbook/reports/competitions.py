"""Match outcomes and participation by competition, year, weight class and stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.methods import SCORE_PREFIX, is_finish, score_margin
from boutbook.functions.numbers import percent
from boutbook.reports.records import join_match_columns
from boutbook.tables import Tables

CUBE_DIMENSIONS = ("year", "competition", "weight", "stage")

# 2 ** 14 registers give a distinct count a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_finish_rates(match: DataFrame) -> DataFrame:
    """Compute finish rates for every combination of ``CUBE_DIMENSIONS``, with all subtotals.

    ``rolled_up`` is a bitmask of the dimensions that a row aggregates over. The cube expands its
    input 16-fold, so matches are pre-aggregated at the finest grain.
    """
    base_counts = match.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("match_count"), F.count_if(is_finish()).alias("finishes")
    )
    cube = base_counts.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("match_count").alias("match_count"),
        F.sum("finishes").alias("finishes"),
    )
    finish_rate = percent("finishes", "match_count").alias("finish_percent")
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "match_count", "finishes", finish_rate
    )


def compute_points_margins(match: DataFrame) -> DataFrame:
    """Summarize the score margins of matches decided on points, by competition and year.

    The median is exact and is computed from a histogram of fewer than 1,000 distinct margins.
    """
    histogram = (
        match.filter(F.col("method").startswith(SCORE_PREFIX))
        .groupBy("competition", "year", "method")
        .count()
        .withColumn("margin", score_margin())
    )
    return histogram.groupBy("competition", "year").agg(
        F.expr("sum(IF(margin IS NULL, 0, count)) AS scored"),
        F.expr("sum(IF(margin IS NULL, count, 0)) AS unreadable"),
        F.expr("sum(IF(margin = 0, count, 0)) AS level_scores"),
        F.expr(
            "sum(margin * count) / sum(IF(margin IS NULL, NULL, count)) AS mean_margin"
        ),
        F.expr("percentile(margin, 0.5, count) AS median_margin"),
        F.expr("max(margin) AS max_margin"),
    )


def estimate_distinct_athletes(tables: Tables) -> DataFrame:
    """Estimate distinct athlete counts per competition and year, per competition, and overall.

    One HyperLogLog sketch is built per competition and year, then merged for the rollup levels.
    """
    yearly_sketches = (
        join_match_columns(tables, "competition", "year")
        .filter("athlete_id IS NOT NULL")
        .groupBy("competition", "year")
        .agg(
            F.count("*").alias("performances"),
            F.hll_sketch_agg("athlete_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    grain = (
        "CASE grouping_id() WHEN 0 THEN 'year' WHEN 1 THEN 'competition' ELSE 'all' END"
    )
    totals = yearly_sketches.rollup("competition", "year").agg(
        F.expr(grain).alias("grain"),
        F.sum("performances").alias("performances"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("athletes"),
    )
    return totals.select("grain", "competition", "year", "performances", "athletes")
