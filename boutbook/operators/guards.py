"""Strict-mode validation checks. Each returns its input DataFrame unchanged or raises."""

from pyspark.sql import DataFrame

from boutbook.errors import EmptyReportError, MalformedRowsError


def require_rows(report: DataFrame, title: str) -> DataFrame:
    """Raise if the report is empty, which usually means that the tables were never loaded."""
    if report.isEmpty():
        raise EmptyReportError(f"{title} has no rows")
    return report


def require_no_errors(rows: DataFrame) -> DataFrame:
    """Raise if any row has ``error`` set, including one such row in the message."""
    error_row = rows.filter("error IS NOT NULL").first()
    if error_row is not None:
        non_null_values = {
            column: value
            for column, value in error_row.asDict().items()
            if value is not None
        }
        raise MalformedRowsError(f"malformed row: {non_null_values}")
    return rows
