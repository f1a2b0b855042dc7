"""Head-to-head records, strength of schedule, shared opponents and schedule similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.graph.bouts import aggregate_head_to_head, aggregate_athlete_totals
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize
from boutbook.tables import union_all


def compute_pair_records(bouts: DataFrame) -> DataFrame:
    """Return the head-to-head record of every pair of athletes who have met."""
    return bouts.groupBy("a_id", "b_id").agg(
        F.expr("count(*) AS bouts"),
        F.expr("count_if(winner_id = a_id) AS a_wins"),
        F.expr("count_if(winner_id = b_id) AS b_wins"),
        F.expr("count_if(winner_id IS NULL) AS undecided"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr(
            "max_by(winner_id, struct(year, match_id)) FILTER (WHERE winner_id IS NOT NULL)"
        ).alias("last_winner_id"),
    )


def compute_schedule_strength(bouts: DataFrame) -> DataFrame:
    """Compute each athlete's mean opponent win rate, weighted by bouts and separately by wins.

    An opponent's win rate excludes their bouts against that athlete.
    """
    matchups = materialize(aggregate_head_to_head(bouts))
    opponent_totals = aggregate_athlete_totals(matchups).selectExpr(
        "athlete_id AS opponent_id", "bouts AS rival_bouts", "wins AS rival_wins"
    )
    opponent_rates = skew_join(matchups, opponent_totals, "opponent_id").withColumn(
        "rate", F.expr("try_divide(rival_wins - losses, rival_bouts - bouts)")
    )
    return opponent_rates.groupBy("athlete_id").agg(
        F.expr("sum(bouts) AS bouts"),
        F.expr("sum(wins) AS wins"),
        F.expr("sum(IF(rate IS NULL, 0, bouts)) AS rated_bouts"),
        F.expr(
            "try_divide(sum(rate * bouts), sum(IF(rate IS NULL, 0, bouts))) AS opponent_rate"
        ),
        F.expr(
            "try_divide(sum(rate * wins), sum(IF(rate IS NULL, 0, wins))) AS beaten_rate"
        ),
    )


def _with_degrees(bouts: DataFrame) -> DataFrame:
    """Return ``aggregate_head_to_head`` with opponent counts ``degree`` and ``rival_degree``."""
    matchups = materialize(aggregate_head_to_head(bouts))
    totals = aggregate_athlete_totals(matchups)
    athlete_degrees = totals.selectExpr("athlete_id", "opponents AS degree")
    opponent_degrees = totals.selectExpr(
        "athlete_id AS opponent_id", "opponents AS rival_degree"
    )
    return skew_join(
        skew_join(matchups, athlete_degrees, "athlete_id"),
        opponent_degrees,
        "opponent_id",
    )


def compare_shared_opponents(bouts: DataFrame) -> DataFrame:
    """Compare results against shared opponents for every pair of athletes who have met.

    A shared opponent forms a triangle. Edges are oriented toward the higher-degree endpoint, so
    even a hub's out-degree is at most sqrt(2 * edge count), and each triangle is found once.
    """
    oriented_edges = materialize(
        _with_degrees(bouts)
        .filter("(degree, athlete_id) < (rival_degree, opponent_id)")
        .selectExpr(
            "athlete_id", "opponent_id", "wins > 0 AS beat", "losses > 0 AS lost"
        )
    )

    def alias_edges(src: str, dst: str) -> DataFrame:
        return oriented_edges.toDF(src, dst, f"{src}_beat_{dst}", f"{dst}_beat_{src}")

    triangles = skew_join(alias_edges("x", "y"), alias_edges("y", "z"), "y").join(
        alias_edges("x", "z"), ["x", "z"]
    )
    triangle_pairs = triangles.selectExpr("""stack(3, x, y, x_beat_z, y_beat_z,
                    x, z, x_beat_y, z_beat_y,
                    y, z, y_beat_x, z_beat_x) AS (one, other, one_beat, other_beat)""")
    pairs = union_all([triangle_pairs, alias_edges("one", "other")]).selectExpr(
        "least(one, other) AS a_id",
        "greatest(one, other) AS b_id",
        "IF(one < other, one_beat, other_beat) AS a_beat",
        "IF(one < other, other_beat, one_beat) AS b_beat",
    )
    return pairs.groupBy("a_id", "b_id").agg(
        F.expr("count(a_beat) AS shared"),
        F.expr("count_if(a_beat AND NOT b_beat) AS a_only"),
        F.expr("count_if(b_beat AND NOT a_beat) AS b_only"),
        F.expr("count_if(a_beat AND b_beat) AS both_beat"),
    )


def _build_similarity_predicate(
    overlap: str, total_size: str, threshold: Fraction
) -> str:
    """Build a SQL Jaccard threshold check from two sets' overlap and the sum of their sizes."""
    return f"{overlap} * {threshold.numerator + threshold.denominator} >= ({total_size}) * {threshold.numerator}"


def _find_candidate_pairs(matchups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate athlete pairs (``small``, ``large``) and their summed set ``sizes``.

    Uses prefix filtering (Xiao et al., 2008): with opponents sorted by ascending degree, a similar
    pair's first shared opponent must leave enough others to reach the required overlap. High-degree
    opponents sort last, so they don't generate a candidate for every pair of athletes they met.
    """
    # Break degree ties by hash bucket (``lot``). An athlete's window has one row per degree and
    # bucket, so it stays small even for a hub.
    matchups = matchups.withColumn("lot", F.expr("pmod(hash(opponent_id), 256)"))
    remaining_expr = "sum(count) OVER (PARTITION BY athlete_id ORDER BY -rival_degree, lot) AS remaining"
    keys = ["athlete_id", "rival_degree", "lot"]
    ranked = skew_join(
        matchups,
        matchups.groupBy(*keys).count().selectExpr(*keys, remaining_expr),
        keys,
    )

    def select_prefixes(role: str, min_total_size: str) -> DataFrame:
        prefixes = ranked.filter(
            _build_similarity_predicate("remaining", min_total_size, threshold)
        )
        return prefixes.select("opponent_id", "athlete_id", "degree", "remaining").toDF(
            "opponent_id", role, f"{role}_size", f"{role}_left"
        )

    small = select_prefixes("small", "2 * degree")
    large = select_prefixes("large", "degree + remaining")
    return (
        skew_join(large, small, "opponent_id")
        .filter("(small_size, small) < (large_size, large)")
        .withColumn("sizes", F.expr("small_size + large_size"))
        .filter(
            _build_similarity_predicate(
                "least(small_left, large_left)", "sizes", threshold
            )
        )
        .select("small", "large", "sizes")
        .distinct()
    )


def similar_schedules(
    bouts: DataFrame, min_similarity: float = 0.4, min_opponents: int = 5
) -> DataFrame:
    """Return all athlete pairs whose opponent sets meet a Jaccard threshold. Results are exact."""
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    matchups = materialize(
        _with_degrees(bouts)
        .filter(f"degree >= {min_opponents:d}")
        .select("athlete_id", "opponent_id", "degree", "rival_degree")
    )
    small_sets, large_sets = (
        matchups.selectExpr(f"athlete_id AS {role}", "opponent_id")
        for role in ("small", "large")
    )
    candidate_opponents = skew_join(
        _find_candidate_pairs(matchups, threshold), small_sets, "small"
    )
    shared_opponents = skew_join(
        candidate_opponents, large_sets, ["large", "opponent_id"], "left_semi"
    )
    overlaps = shared_opponents.groupBy("small", "large", "sizes").count()
    return overlaps.filter(
        _build_similarity_predicate("count", "sizes", threshold)
    ).selectExpr(
        "least(small, large) AS a_id",
        "greatest(small, large) AS b_id",
        "count AS shared",
        "count / (sizes - count) AS similarity",
    )
