"""Exact percentages and safe casts. Columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total`` for two counts, or null if ``total`` is 0.

    Rounds half up to two decimal places using integer arithmetic, because doubles round 23 of 160
    to 14.37 instead of 14.38.
    """
    return F.expr(f"(20000L * {part} + {total}) DIV nullif(2L * {total}, 0) / 100")


def to_integer(column: str, data_type: str = "bigint") -> Column:
    """Cast ASCII digits with optional sign and padding to an integer, or return null if invalid."""
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A\s*[+-]?[0-9]+\s*\z' THEN try_cast({column} AS {data_type}) END"
    )


def is_bad_id(column: str) -> Column:
    """Return whether an ID is non-null but not a valid 64-bit integer."""
    return F.isnotnull(column) & F.isnull(to_integer(column))


def is_bad_year(column: str) -> Column:
    """Return whether a year is present but not a valid 32-bit integer. Blanks count as missing."""
    return F.isnull(to_integer(column, "int")) & F.expr(
        rf"coalesce({column} RLIKE r'\S', false)"
    )
