"""Recognising fetches that a stream has delivered before.

A ledger is a stored table of earlier rows, divided by day. Copies of a fetch have the same time, so
only the days that a batch touches are read. Unlike streaming deduplication, this holds no state in
memory and needs no limit on lateness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.sources.scratch import materialize_with_metrics
from boutbook.sources.store import Version

MICROS_PER_DAY = 24 * 3600 * 1_000_000


def deduplicate_against_ledger(
    rows: DataFrame,
    key: Sequence[str],
    stored: Version,
    ledger: str,
    margin_days: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The rows, with their ``day``, that the ledger lacks; and the ledger's rows of nearby days."""
    dated = rows.withColumn(
        "day", F.expr(f"floor(unix_micros(fetched_at) / {MICROS_PER_DAY})")
    )
    dated, found = materialize_with_metrics(dated, days=F.collect_set("day"))
    if ledger not in stored.stored or not found["days"]:
        return dated, dated.limit(0)
    days = {
        day + shift
        for day in found["days"]
        for shift in range(-margin_days, margin_days + 1)
    }
    nearby = stored.read(ledger).filter(f"day IN ({', '.join(map(str, sorted(days)))})")
    return dated.join(nearby, list(key), "left_anti"), nearby
