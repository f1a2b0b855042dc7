"""All-time athlete rankings from bout outcomes, using PageRank and the Bradley-Terry model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.graph.bouts import (
    filter_decided_bouts,
    aggregate_head_to_head,
    aggregate_athlete_totals,
)
from boutbook.graph.edges import laid_out
from boutbook.graph.fixed_point import solve
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize

_PRESTIGE_STEPS_PER_PASS = 6
_STRENGTH_STEPS_PER_PASS = 2
# Damp the update so that two athletes' strengths don't oscillate indefinitely.
_STRENGTH_STEP_SIZE = 0.85


def prestige(
    bouts: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, normalized to a mean ``score`` of 1.

    Uniformly redistributing the rank of dangling nodes (unbeaten athletes) only rescales the
    scores, so it is done once at the end. If a sequence of iterations changes no score by more than
    e times what the same iterations accumulate from zero, each score has a relative error of at
    most e, or 2e after normalization.
    """
    matchups = materialize(aggregate_head_to_head(filter_decided_bouts(bouts)))
    totals = materialize(aggregate_athlete_totals(matchups))
    loss_totals = totals.selectExpr("athlete_id", "losses AS all_losses")
    transitions = skew_join(
        matchups.filter("losses > 0"), loss_totals, "athlete_id"
    ).selectExpr(
        "athlete_id AS src", "opponent_id AS dst", "losses / all_losses AS share"
    )
    # Zero-weight self-loops keep winless athletes in each iteration's output.
    self_loops = totals.selectExpr(
        "athlete_id AS src", "athlete_id AS dst", "0D AS share"
    )
    reset_prob = 1 - damping
    agg_exprs = [
        F.expr(f"{reset_prob}D + {damping}D * sum(share * value) AS value"),
        F.expr(f"{reset_prob}D + {damping}D * sum(share * built_up) AS built_up"),
        F.expr("max(IF(src = dst, before, NULL)) AS before"),
    ]

    with laid_out(transitions.unionByName(self_loops)) as edges:

        def update_scores(scores: DataFrame) -> DataFrame:
            scores = scores.selectExpr(
                "id", "value", "0D AS built_up", "value AS before"
            )
            for _ in range(_PRESTIGE_STEPS_PER_PASS):
                scores = (
                    edges.with_source(scores)
                    .groupBy(F.expr("dst AS id"))
                    .agg(*agg_exprs)
                )
            return scores.selectExpr(
                "id", "value", "2 * abs(value - before) / built_up AS error"
            )

        scores = solve(
            totals.selectExpr("athlete_id AS id", "1D AS value"),
            update_scores,
            tolerance,
        )

    mean = scores.agg(F.avg("value")).first()[0]
    normalized = scores.select(
        F.col("id").alias("athlete_id"), (F.col("value") / mean).alias("score")
    )
    return totals.select("athlete_id", "wins", "losses").join(normalized, "athlete_id")


def strengths(bouts: DataFrame, tolerance: float = 5e-3) -> DataFrame:
    """Fit each athlete's Bradley-Terry ``strength``: s beats t with probability s / (s + t).

    A prior of one virtual win and one virtual loss against strength 1 keeps the estimates finite
    for unbeaten athletes. Log-strengths are fitted with Newman's iteration (2023). To first order,
    their error is bounded by the largest ratio of an athlete's gradient to the prior's curvature.
    """
    matchups = materialize(aggregate_head_to_head(filter_decided_bouts(bouts)))
    totals = aggregate_athlete_totals(matchups)

    def sigmoid(logit: str) -> str:
        return f"1 / (1 + exp(least(-({logit}), 300)))"

    # Weight each result by the probability of the opposite outcome. The sums match at the optimum.
    agg_exprs = [
        F.expr("max(own) AS own"),
        F.expr(
            f"{sigmoid('-max(own)')} + sum(wins * {sigmoid('rival - own')}) AS upward"
        ),
        F.expr(
            f"{sigmoid('max(own)')} + sum(losses * {sigmoid('own - rival')}) AS downward"
        ),
    ]
    curvature = f"greatest(2 * {sigmoid('own')} * {sigmoid('-own')}, 1e-3)"
    update_exprs = [
        "dst AS id",
        f"own + {_STRENGTH_STEP_SIZE}D * ln(upward / downward) AS value",
        f"abs(upward - downward) / {curvature} AS error",
    ]
    matchup_edges = matchups.selectExpr(
        "opponent_id AS src", "athlete_id AS dst", "wins", "losses"
    )

    with laid_out(matchup_edges) as edges:

        def update_strengths(log_strengths: DataFrame) -> DataFrame:
            for _ in range(_STRENGTH_STEPS_PER_PASS):
                endpoints = (
                    log_strengths.selectExpr("id", f"value AS {role}")
                    for role in ("rival", "own")
                )
                log_strengths = (
                    edges.with_ends(*endpoints)
                    .groupBy("dst")
                    .agg(*agg_exprs)
                    .selectExpr(*update_exprs)
                )
            return log_strengths

        log_strengths = solve(
            totals.selectExpr("athlete_id AS id", "0D AS value"),
            update_strengths,
            tolerance,
        )

    fitted = log_strengths.selectExpr("id AS athlete_id", "exp(value) AS strength")
    return totals.select("athlete_id", "wins", "losses").join(fitted, "athlete_id")
