"""Data for the win rate vs. finish rate chart, with binning and sampling to limit its size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutbook.reports.records import (
    athlete_records,
    filter_known_athletes,
    compute_profile_records,
    filter_profiled_athletes,
    compute_season_records,
)
from boutbook.sources.scratch import materialize
from boutbook.tables import Tables

PERCENTILES = (10, 25, 50, 75, 90, 99)


def build_chart_points(tables: Tables) -> DataFrame:
    """Return one point per athlete record. Athletes without a win get a finish rate of 0."""
    return athlete_records(tables).fillna({"sub_percent": 0.0})


def _bin_index_sql(percent_column: str, bin_width: int) -> str:
    """Return SQL for the bin index of a percentage; 100 falls in the last bin."""
    return f"int(least(floor({percent_column} / {bin_width}), {99 // bin_width}))"


def build_density_grid(points: DataFrame, bin_width: int = 5) -> DataFrame:
    """Aggregate points into square bins, each with its totals and its top athlete by wins."""
    cells = points.groupBy(
        F.expr(f"{_bin_index_sql('win_percent', bin_width)} * {bin_width} AS win_bin"),
        F.expr(f"{_bin_index_sql('sub_percent', bin_width)} * {bin_width} AS sub_bin"),
    ).agg(
        F.count("*").alias("athletes"),
        F.sum("wins").alias("wins"),
        F.sum("subs").alias("subs"),
        F.expr("min(struct(-wins, id, name)) AS top"),
    )
    return cells.selectExpr(
        "* EXCEPT (top)", "top.id AS top_id", "top.name AS top_name"
    )


def stratified_sample(
    points: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` athletes per 10-point win rate bin and add sample weights.

    Sampling orders by a hash of the id, so it is deterministic. Spark applies the limit within each
    task before the shuffle, so no task has to hold an entire stratum.
    """
    points = materialize(
        points.withColumn("stratum", F.expr(_bin_index_sql("win_percent", 10)))
    )
    sample_window = Window.partitionBy("stratum").orderBy(
        F.xxhash64("id", F.lit(seed)), "id"
    )
    ranked = points.withColumn("draw", F.row_number().over(sample_window))
    sampled = ranked.filter(f"draw <= {per_stratum:d}")
    weights = points.groupBy("stratum").agg(
        F.expr(f"count(*) / least(count(*), {per_stratum:d}) AS sample_weight")
    )
    return sampled.join(weights, "stratum").select(*points.columns, "sample_weight")


def fit_seasonal_trend(tables: Tables, min_matches: int = 5) -> DataFrame:
    """Compute each year's least-squares fit of finish rate on win rate, and their correlation."""
    seasons = compute_season_records(tables).filter(
        f"total_matches >= {min_matches:d} AND wins > 0"
    )
    points = filter_known_athletes(
        seasons, filter_profiled_athletes(tables.athlete)
    ).selectExpr("year", "wins / total_matches AS x", "subs / wins AS y")
    # Detect constant values with min/max, since floating-point error can leave a nonzero variance.
    moments = points.groupBy("year").agg(
        F.expr("count(*) AS athletes"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr("covar_pop(x, y) AS covariance"),
        F.expr("IF(min(x) < max(x), var_pop(x), NULL) AS var_x"),
        F.expr("IF(min(y) < max(y), var_pop(y), NULL) AS var_y"),
    )
    return moments.selectExpr(
        "year",
        "athletes",
        "covariance / var_x AS slope",
        "mean_y - covariance / var_x * mean_x AS intercept",
        "covariance / sqrt(var_x * var_y) AS correlation",
    )


def estimate_record_quantiles(tables: Tables, accuracy: int = 2000) -> DataFrame:
    """Estimate ``PERCENTILES`` of win rate, finish rate and match count for each debut year.

    The relative rank error is at most ``1 / accuracy``. Sketches are merged across tasks.
    """
    measures = (
        compute_profile_records(tables)
        .unpivot(
            "debut_year",
            ["win_percent", "sub_percent", "total_matches"],
            "measure",
            "value",
        )
        .filter("value IS NOT NULL")
    )
    fractions = [pct / 100 for pct in PERCENTILES]
    quantiles = measures.groupBy("debut_year", "measure").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", fractions, accuracy).alias("estimates"),
    )
    estimates_by_pct = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    )
    return quantiles.select("*", estimates_by_pct.alias("pct", "estimate")).select(
        "debut_year", "measure", "pct", "n", "estimate"
    )
