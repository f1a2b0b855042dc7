"""Fixed-point iteration on one value per vertex, run until the error bound is within tolerance."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.errors import ConvergenceError
from boutbook.sources.scratch import materialize_with_metrics

MEMORY = 8
MAX_PASSES = 500


def _update_gram_matrix(gram: np.ndarray, inner_products: list[float]) -> np.ndarray:
    """Prepend the latest residual's inner products, restarting if its norm more than doubled."""
    should_restart = len(gram) > 0 and inner_products[0] > 4 * gram[0, 0]
    size = 1 if should_restart else min(len(gram) + 1, MEMORY)
    updated = np.empty((size, size))
    updated[0, :] = updated[:, 0] = inner_products[:size]
    updated[1:, 1:] = gram[: size - 1, : size - 1]
    return updated


def _compute_mixing_weights(gram: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the combined residuals."""
    ridge = np.diag(1e-10 * gram.diagonal() + 1e-100)
    weights = np.linalg.solve(gram + ridge, np.ones(len(gram)))
    return (weights / weights.sum()).tolist()


def _update_history(updated: DataFrame, state: DataFrame) -> DataFrame:
    """Prepend each vertex's new value to ``results`` and its residual to ``steps``."""
    return updated.join(state, "id").selectExpr(
        "id",
        "error",
        f"slice(array(value) || results, 1, {MEMORY}) AS results",
        f"slice(array(value - guess) || steps, 1, {MEMORY}) AS steps",
    )


def solve(
    start: DataFrame, update_fn: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Iterate ``update_fn`` on ``(id, value)`` until every ``error`` it adds is within tolerance.

    Each pass starts from a weighted combination of recent results (Anderson acceleration), which
    saves many passes over the edges. The history stays in the vertex rows; only a few aggregates
    are collected to the driver.
    """
    product_aggs = {
        f"product_{lag}": F.expr(f"sum(steps[0] * get(steps, {lag}))")
        for lag in range(MEMORY)
    }
    max_error = F.expr("coalesce(max(error), 0)")
    history_cols = dict.fromkeys(("results", "steps"), F.array().cast("array<double>"))
    state = start.withColumnRenamed("value", "guess").withColumns(history_cols)
    gram = np.empty((0, 0))
    for _ in range(MAX_PASSES):
        updated = update_fn(state.selectExpr("id", "guess AS value"))
        state, metrics = materialize_with_metrics(
            _update_history(updated, state), error=max_error, **product_aggs
        )
        if metrics["error"] <= tolerance:
            return state.selectExpr("id", "results[0] AS value")
        gram = _update_gram_matrix(gram, [metrics[name] for name in product_aggs])
        weights = enumerate(_compute_mixing_weights(gram))
        weighted_sum = " + ".join(
            f"{weight!r}D * results[{lag}]" for lag, weight in weights
        )
        state = state.selectExpr("id", f"{weighted_sum} AS guess", *history_cols)
    raise ConvergenceError(
        f"the error is still {metrics['error']:.3g} after {MAX_PASSES} passes"
    )
