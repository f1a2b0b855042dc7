"""Cluster athletes into styles and recommend finishes based on the methods they win by."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boutbook.errors import ConvergenceError
from boutbook.models.outcomes import FIRST_PREDICTED_YEAR
from boutbook.operators.numbering import number_sorted_rows
from boutbook.operators.skew import skew_join
from boutbook.reports.records import filter_profiled_athletes
from boutbook.reports.submissions import get_finish_performances
from boutbook.sources.scratch import materialize, materialize_with_metrics
from boutbook.tables import Tables

MAX_ITERATIONS = 1000


def count_wins_by_method(tables: Tables) -> DataFrame:
    """Count ``wins`` by finishing ``method`` for each athlete with a profile."""
    wins = (
        get_finish_performances(tables, "method")
        .filter("result = 'W'")
        .groupBy("athlete_id", "method")
        .agg(F.count("*").alias("wins"))
    )
    profiled_ids = filter_profiled_athletes(tables.athlete).selectExpr(
        "id AS athlete_id"
    )
    return skew_join(wins, profiled_ids, "athlete_id", "left_semi")


def _aggregate_finish_totals(wins: DataFrame) -> DataFrame:
    return wins.groupBy("athlete_id").agg(
        F.sum("wins").alias("finish_wins"), F.count("*").alias("techniques")
    )


def _assign_styles(shares: DataFrame, styles: int, seed: int) -> DataFrame:
    """Assign each ``athlete_id`` a ``style_id`` using k-means on sparse vectors of method shares."""
    method_index = number_sorted_rows(
        shares.select("method").distinct(), ["method"], "axis", start=0
    )
    if not (num_features := method_index.count()):
        return shares.selectExpr("athlete_id", "0 AS style_id")
    # Spark has no built-in function to create a sparse vector, so parse one from its serialized form.
    vector_json = f"""to_json(named_struct('features', named_struct(
        'type', 0, 'size', {num_features}, 'indices', profile.axis, 'values', profile.share)))"""
    vector = F.from_json(F.expr(vector_json), StructType().add("features", VectorUDT()))
    features = materialize(
        skew_join(shares, method_index, "method")
        .groupBy("athlete_id")
        .agg(F.expr("sort_array(collect_list(struct(axis, share))) AS profile"))
        .select("athlete_id", vector["features"].alias("features"))
    )
    # The default solver fails when there are fewer distinct feature vectors than clusters.
    estimator = KMeans(k=styles, seed=seed, maxIter=MAX_ITERATIONS, solver="row")
    model = estimator.setPredictionCol("style_id").fit(features)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the styles still move after {MAX_ITERATIONS} iterations"
        )
    return materialize(model.transform(features).drop("features"))


def cluster_styles(
    tables: Tables, styles: int = 5, min_wins: int = 10, seed: int = 1
) -> DataFrame:
    """Cluster athletes by each method's share of their finish wins.

    ``distance`` is the exact Euclidean distance to the cluster centroid over all methods.
    """
    wins = materialize(count_wins_by_method(tables))
    eligible_athletes = _aggregate_finish_totals(wins).filter(
        f"finish_wins >= {min_wins:d}"
    )
    shares = skew_join(wins, eligible_athletes, "athlete_id").selectExpr(
        "*", "wins / finish_wins AS share"
    )
    assignments = _assign_styles(shares, styles, seed)
    clustered_shares = skew_join(shares, assignments, "athlete_id")
    share_totals = clustered_shares.groupBy("style_id", "method").agg(
        F.sum("share").alias("total")
    )
    centroids = materialize(
        skew_join(
            share_totals, assignments.groupBy("style_id").count(), "style_id"
        ).selectExpr("style_id", "method", "total / count AS mean")
    )
    # Methods an athlete never used contribute their squared means: the sum over all methods minus
    # the sum over used ones. Sum as decimals so that the subtraction is exact.
    sum_squares_expr = "sum(CAST(mean * mean AS decimal(26, 24)))"
    squared_norms = centroids.groupBy("style_id").agg(
        F.expr(f"{sum_squares_expr} AS all_squares")
    )
    partial_distances = (
        skew_join(clustered_shares, centroids, ["style_id", "method"])
        .groupBy("athlete_id", "finish_wins", "style_id")
        .agg(
            F.expr("sum(pow(share - mean, 2)) AS gaps"),
            F.expr(f"{sum_squares_expr} AS used_squares"),
        )
    )
    distance_expr = "sqrt(gaps + (all_squares - used_squares)) AS distance"
    return skew_join(partial_distances, squared_norms, "style_id").selectExpr(
        "athlete_id", "finish_wins", "style_id", distance_expr
    )


def _find_signature_methods(wins: DataFrame, total_wins: int) -> DataFrame:
    """Find each athlete's ``signature``: the method whose wins most exceed the expected count."""
    base_rates = wins.groupBy("method").agg(
        F.expr(f"sum(wins) / {total_wins} AS usual")
    )
    joined = skew_join(
        skew_join(wins, _aggregate_finish_totals(wins), "athlete_id"),
        base_rates,
        "method",
    )
    return joined.groupBy("athlete_id", "finish_wins", "techniques").agg(
        F.expr(
            "min_by(method, struct(finish_wins * usual - wins, method)) AS signature"
        )
    )


def _assign_peer_groups(athletes: DataFrame) -> DataFrame:
    """Assign each athlete to two peer groups: their signature group and a global fallback."""
    fallback_group = athletes.withColumns(
        {"signature": F.lit(""), "fallback": F.lit(True)}
    )
    return athletes.withColumn("fallback", F.lit(False)).unionByName(fallback_group)


def recommend_finishes(
    tables: Tables,
    before_year: int = FIRST_PREDICTED_YEAR,
    top_k: int = 3,
    min_wins: int = 5,
) -> DataFrame:
    """Recommend the most common finishes among each athlete's peers that the athlete hasn't won by.

    Methods are ranked once per peer group. Each athlete's candidates are limited to the first
    ``top_k`` ranks plus one per method they already use, which does not change the result.
    """
    history = tables._replace(match=tables.match.filter(f"year < {before_year:d}"))
    wins, metrics = materialize_with_metrics(
        count_wins_by_method(history), wins=F.expr("coalesce(sum(wins), 1)")
    )
    members = _assign_peer_groups(
        materialize(_find_signature_methods(wins, metrics["wins"]))
    )
    group_keys = ["signature", "fallback"]
    grouped_wins = skew_join(wins, members, "athlete_id").groupBy(*group_keys, "method")
    ranked = number_sorted_rows(
        grouped_wins.agg(F.sum("wins").alias("wins")),
        ["fallback", "signature", F.desc("wins"), "method"],
        "rank",
    )
    rank_bounds = ranked.groupBy(*group_keys).agg(
        F.min("rank").alias("top"), F.max("rank").alias("bottom")
    )
    candidates = skew_join(
        members.filter(f"finish_wins >= {min_wins:d}"), rank_bounds, group_keys
    ).selectExpr(
        "athlete_id",
        f"explode(sequence(top, least(bottom, top + techniques + {top_k - 1}))) AS rank",
    )
    unused_methods = (
        skew_join(candidates, ranked.select("rank", "method"), "rank")
        .groupBy("athlete_id", "method")
        .agg(F.min("rank").alias("rank"))
        .join(wins, ["athlete_id", "method"], "left_anti")
    )
    row_number = F.row_number().over(Window.partitionBy("athlete_id").orderBy("rank"))
    return unused_methods.select(
        "athlete_id", row_number.alias("place"), "method"
    ).filter(f"place <= {top_k:d}")
