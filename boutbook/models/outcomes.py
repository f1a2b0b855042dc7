"""Predict bout winners and whether a match ends in a finish."""

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutbook.functions.methods import is_finish
from boutbook.graph.bouts import filter_decided_bouts, symmetrize_pairs
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize, materialize_with_metrics

FIRST_PREDICTED_YEAR = 2022

# Athlete features, computed from wins and losses in prior years.
FORM_FEATURES = {
    "win_odds": "ln((wins + 2) / (losses + 2))",
    "experience": "ln(1 + wins + losses)",
    "newcomer": "double(wins + losses = 0)",
}
CONTEXT_FEATURES = ("competition", "stage", "weight")


def _clipped_sigmoid(log_odds: str) -> Column:
    """Convert log-odds to a probability, clipping them so the result is never exactly 0 or 1."""
    return F.expr(f"1 / (1 + exp(-greatest(least({log_odds}, 20), -20)))")


def compute_form_differences(bouts: DataFrame) -> DataFrame:
    """Return each dated, decided bout with ``a_won`` and the ``FORM_FEATURES`` differences (a - b).

    Features are computed as of the start of the bout's year.
    """
    decided_bouts = filter_decided_bouts(bouts).filter("year IS NOT NULL")
    examples = materialize(
        decided_bouts.select("match_id", "year", "a_id", "b_id", "winner_id")
    )
    cumulative_window = "OVER (PARTITION BY athlete_id ORDER BY year)"
    form = (
        symmetrize_pairs(examples)
        .groupBy("athlete_id", "year")
        .agg(
            F.expr("count_if(winner_id = athlete_id) AS won"),
            F.expr("count_if(winner_id <> athlete_id) AS lost"),
        )
        .withColumn("wins", F.expr(f"sum(won) {cumulative_window} - won"))
        .withColumn("losses", F.expr(f"sum(lost) {cumulative_window} - lost"))
    )
    for side in "ab":
        feature_exprs = (
            f"{formula} AS {side}_{name}" for name, formula in FORM_FEATURES.items()
        )
        side_features = form.selectExpr(
            f"athlete_id AS {side}_id", "year", *feature_exprs
        )
        examples = skew_join(examples, side_features, [f"{side}_id", "year"])
    diff_exprs = (f"a_{name} - b_{name} AS {name}" for name in FORM_FEATURES)
    return examples.selectExpr(
        "match_id", "year", "a_id", "b_id", "winner_id = a_id AS a_won", *diff_exprs
    )


def predict_winners(
    bouts: DataFrame, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict the probability ``p_a_wins`` for each decided bout from ``first_year`` onward.

    Trains a logistic regression on the earlier years. The model has no intercept, so predictions
    are symmetric in athletes a and b.
    """
    examples, metrics = materialize_with_metrics(
        compute_form_differences(bouts),
        training=F.expr(f"count_if(year < {first_year:d})"),
    )
    weights = [0.0] * len(FORM_FEATURES)
    if metrics["training"]:
        training = examples.filter(f"year < {first_year:d}")
        labelled = training.selectExpr("double(a_won) AS label", *FORM_FEATURES)
        vectors = VectorAssembler(
            inputCols=list(FORM_FEATURES), outputCol="features"
        ).transform(labelled)
        estimator = LogisticRegression(
            fitIntercept=False, regParam=1 / metrics["training"]
        )
        weights = estimator.fit(vectors).coefficients
    # Round to six decimal places to remove floating-point noise caused by summation order.
    log_odds = " + ".join(
        f"{weight:.6f}D * {name}" for weight, name in zip(weights, FORM_FEATURES)
    )
    holdout = examples.filter(f"year >= {first_year:d}")
    return holdout.withColumn("p_a_wins", _clipped_sigmoid(log_odds)).drop(
        *FORM_FEATURES
    )


def predict_finishes(
    match: DataFrame, first_year: int = FIRST_PREDICTED_YEAR, prior_matches: int = 100
) -> DataFrame:
    """Predict the probability ``p_finish`` for each match from ``first_year`` onward with naive Bayes.

    Each value in ``CONTEXT_FEATURES`` shifts the baseline log-odds. Its finish rate is smoothed
    towards the overall rate with a pseudocount of ``prior_matches``, so rare values have little
    effect and unseen values have none. The model is stored as a DataFrame, so it scales to any
    number of competitions.
    """
    # Encode values as JSON so that null is treated as its own category.
    feature_cols = (
        F.expr(f"to_json(array({name})) AS {name}") for name in CONTEXT_FEATURES
    )
    label_col = is_finish().alias("finished")
    examples = match.filter("method IS NOT NULL").select(
        "id", "year", label_col, *feature_cols
    )
    counts, metrics = materialize_with_metrics(
        examples.filter(f"year < {first_year:d}")
        .unpivot("finished", list(CONTEXT_FEATURES), "circumstance", "value")
        .groupBy("circumstance", "value")
        .agg(
            F.expr("count_if(finished) AS yes"), F.expr("count_if(NOT finished) AS no")
        ),
        yes=F.expr(f"coalesce(sum(yes), 0) / {len(CONTEXT_FEATURES)}"),
        no=F.expr(f"coalesce(sum(no), 0) / {len(CONTEXT_FEATURES)}"),
    )
    rate = (metrics["yes"] + 1) / (metrics["yes"] + metrics["no"] + 2)
    base_log_odds = log(rate / (1 - rate))
    shift_expr = f"ln((yes + {prior_matches * rate}D) / (no + {prior_matches * (1 - rate)}D)) - {base_log_odds}D"
    holdout = examples.filter(f"year >= {first_year:d}")
    for name in CONTEXT_FEATURES:
        value_counts = counts.filter(f"circumstance = '{name}'")
        shifts = value_counts.selectExpr(
            f"value AS {name}", f"{shift_expr} AS {name}_shift"
        )
        holdout = skew_join(holdout, shifts, name, "left")
    log_odds = " + ".join(
        [
            f"{base_log_odds}D",
            *(f"coalesce({name}_shift, 0)" for name in CONTEXT_FEATURES),
        ]
    )
    return holdout.select(
        "id", "finished", _clipped_sigmoid(log_odds).alias("p_finish")
    )
