"""Elo ratings computed per season.

Matches have no dates, so all bouts in a year use the ratings from the start of that year. Results
are partitioned by each athlete's next season, and each season reads its own partition. Processing a
year therefore touches only the athletes who competed in it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.graph.bouts import symmetrize_pairs
from boutbook.operators.skew import skew_join
from boutbook.sources.filesystem import FileSystem
from boutbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

STARTING_RATING = 1500.0
RATING_SCALE = 400
POINTS_PER_BOUT = 32
# A year with more bouts is scaled down to the weight of this many, capping the rating change.
FULL_WEIGHT_BOUTS = 10

_HISTORY = (
    "athlete_id bigint, season string, next_season string, bouts bigint, "
    "rating_before double, rating_after double"
)


def _aggregate_season_matchups(bouts: DataFrame) -> DataFrame:
    """Aggregate ``bouts`` and ``score`` by season, athlete and opponent, then range-partition.

    ``season`` is the year as a string, because Spark would recompile the filter for every numeric
    literal.
    """
    rated_bouts = bouts.filter("year IS NOT NULL AND (drawn OR winner_id IS NOT NULL)")
    season_bouts = rated_bouts.selectExpr(
        "string(year) AS season", "a_id", "b_id", "winner_id", "drawn"
    )
    athlete_bouts = symmetrize_pairs(materialize(season_bouts))
    matchups = athlete_bouts.groupBy("season", "athlete_id", "opponent_id").agg(
        F.expr("count(*) AS bouts"),
        F.expr("count_if(winner_id = athlete_id) + count_if(drawn) / 2 AS score"),
    )
    next_season_expr = "lead(season) OVER (PARTITION BY athlete_id ORDER BY int(season)) AS next_season"
    athlete_seasons = (
        athlete_bouts.select("athlete_id", "season")
        .distinct()
        .selectExpr("*", next_season_expr)
    )
    joined = skew_join(matchups, athlete_seasons, ["athlete_id", "season"])
    return joined.repartitionByRange("season", "athlete_id", "opponent_id")


def _play(met: DataFrame, entering: DataFrame) -> DataFrame:
    """Compute a season's history rows from matchups (``met``) and prior ratings (``entering``)."""
    for join_key, rating_col in (("athlete_id", "own"), ("opponent_id", "rival")):
        prior_ratings = entering.selectExpr(
            f"athlete_id AS {join_key}", f"rating_after AS {rating_col}"
        )
        met = skew_join(met, prior_ratings, join_key, "left")
    rating, opponent_rating = (
        f"coalesce({rating_col}, {STARTING_RATING}D)" for rating_col in ("own", "rival")
    )
    score_residual = f"sum(score - bouts / (1 + pow(10, ({opponent_rating} - {rating}) / {RATING_SCALE})))"
    k_factor = f"{POINTS_PER_BOUT} * least(1D, {FULL_WEIGHT_BOUTS} / sum(bouts))"
    return met.groupBy("athlete_id", "season", "next_season").agg(
        F.expr("sum(bouts) AS bouts"),
        F.expr(f"max({rating}) AS rating_before"),
        F.expr(f"max({rating}) + {k_factor} * {score_residual} AS rating_after"),
    )


def elo_by_year(bouts: DataFrame) -> DataFrame:
    """Return each athlete's rating before and after every year in which they won, lost or drew."""
    spark = bouts.sparkSession
    matchups, metrics = materialize_with_metrics(
        _aggregate_season_matchups(bouts), seasons=F.collect_set("season")
    )
    ratings_dir = new_scratch_path(spark, "ratings")
    reader = spark.read.schema(_HISTORY)
    fs = FileSystem(spark, ratings_dir)

    def read_ratings(path: str) -> DataFrame:
        return reader.parquet(*filter(fs.exists, [path]))

    for season in sorted(metrics["seasons"], key=int):
        ratings = _play(
            matchups.filter(f"season = '{season}'"),
            read_ratings(f"{ratings_dir}/next_season={season}"),
        )
        ratings.write.mode("append").partitionBy("next_season").parquet(ratings_dir)
    return read_ratings(ratings_dir).selectExpr(
        "athlete_id", "int(season) AS year", "bouts", "rating_before", "rating_after"
    )
