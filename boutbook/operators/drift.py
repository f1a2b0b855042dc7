"""Measure data drift between snapshots and the live tables.

Cells shifted by a new page layout, or a truncated crawl, violate no constraint, but they do change
a column's value distribution.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.operators.skew import skew_join
from boutbook.schemas import MATCH_FIELDS
from boutbook.sources.scratch import materialize_all
from boutbook.tables import Tables


def _count_field_values(
    tables: Tables, scope_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows per ``field`` and ``value``. Values are wrapped in a struct for null-safe joins."""
    string_matches = tables.match.withColumn("year", F.col("year").cast("string"))
    unpivoted = string_matches.unpivot(
        list(scope_cols), list(MATCH_FIELDS), "field", "text"
    ).unionByName(
        tables.performance.unpivot(list(scope_cols), "result", "field", "text")
    )
    return unpivoted.groupBy(*scope_cols, "field", F.struct("text").alias("value")).agg(
        F.count("*").alias(count_col)
    )


def compute_value_drift(archive: Tables, live: Tables) -> DataFrame:
    """Compute missing and unseen value counts and ``distance`` per ``snapshot`` and ``field``.

    ``distance`` is the total variation distance from the live column: 1 minus the overlap of the
    two distributions.
    """
    key_cols = ["field", "snapshot"]
    snapshot_counts, live_counts = materialize_all(
        _count_field_values(archive, ["snapshot"], "offered"),
        _count_field_values(live, [], "stored"),
    )
    totals = snapshot_counts.groupBy(*key_cols).agg(F.sum("offered").alias("row_count"))
    live_totals = live_counts.groupBy("field").agg(F.sum("stored").alias("live_rows"))
    totals = totals.join(live_totals, "field", "left").fillna({"live_rows": 0})
    joined = skew_join(
        skew_join(snapshot_counts, live_counts, ["field", "value"], "left"),
        totals,
        key_cols,
    )
    overlap_sql = (
        "sum(IF(stored IS NULL, 0, least(offered / row_count, stored / live_rows)))"
    )
    is_unseen_sql = "stored IS NULL AND value.text IS NOT NULL"
    return joined.groupBy("snapshot", "field", "row_count", "live_rows").agg(
        F.expr("sum(IF(value.text <> '', 0, offered)) AS missing_rows"),
        F.expr("sum(IF(stored IS NULL, offered, 0)) AS unseen_rows"),
        F.expr(
            f"min(IF({is_unseen_sql}, struct(-offered, value.text), NULL)).text AS top_unseen"
        ),
        F.expr(f"IF(live_rows > 0, greatest(1 - {overlap_sql}, 0), NULL) AS distance"),
    )
