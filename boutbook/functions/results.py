"""Match results from one athlete's perspective: 'W', 'L' or 'D'."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def opposite_result(result: str = "result") -> Column:
    """Return the opponent's result, treating anything but a win or a loss as a draw."""
    return F.expr(f"CASE {result} WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' ELSE 'D' END")


def results_agree(left: str, right: str) -> Column:
    """Return whether two results are consistent: a win and a loss, or two draws."""
    return F.expr(f"coalesce({left} IN ('W', 'L', 'D'), false)") & F.equal_null(
        opposite_result(left), right
    )
