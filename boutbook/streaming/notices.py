"""Snapshot loading triggered by completion events (notices)."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boutbook.errors import LoadValidationError, IncompleteSnapshotError
from boutbook.plans.load import checked_tables, write_live_tables, write_sound_part
from boutbook.sources.snapshots import (
    ParquetSnapshots,
    SnapshotFolder,
    SnapshotSource,
    read_existing_snapshot,
)
from boutbook.sources.store import StoredTable, TableStore, Version
from boutbook.streaming.job import start_stream

log = logging.getLogger(__name__)

REFUSED = "refused_notices"

_NAME = "coalesce(snapshot, '')"
_RECENCY = "array(unix_micros(finished_at), event_id)"


def stream_completion_events(snapshots: SnapshotFolder | ParquetSnapshots) -> DataFrame:
    """Read the completion markers written by extract jobs as a stream of events.

    A repaired snapshot keeps its original timestamp, so it is not reported as a new snapshot.
    """
    reader = snapshots.spark.readStream.schema(
        "notes struct<snapshot: string, finished_at: bigint>"
    )
    notes_df = (
        reader.json(snapshots.finish_marks)
        .select("notes.*")
        .filter("finished_at IS NOT NULL")
    )
    finished_at_expr = "timestamp_micros(finished_at) AS finished_at"
    return notes_df.selectExpr(
        "xxhash64(snapshot, finished_at) AS event_id", "snapshot", finished_at_expr
    )


def get_loaded_snapshots(version: Version) -> list[str]:
    """Return the snapshots loaded through events since the last manual load, in load order."""
    return version.notes.get("loads", [])


def _write_snapshot_tables(
    source: SnapshotSource, name: str | None, live: TableStore, lenient: bool
) -> dict[str, StoredTable]:
    if not name:
        raise LoadValidationError("", {"missing_name": 1})
    try:
        if lenient:
            return write_sound_part(read_existing_snapshot(source, name), live)
        return write_live_tables(checked_tables(source.read(name), name), live)
    except IncompleteSnapshotError as error:
        raise LoadValidationError(name, {"unfinished_snapshot": 1}) from error


def _get_live_recency(source: SnapshotSource, version: Version) -> list[int] | None:
    """Return the live snapshot's ``[finished_at, event_id]``, using the source for manual loads."""
    if "notice" in version.notes or not isinstance(source, SnapshotFolder):
        return version.notes.get("notice")
    finished_at = (
        source.store(version.notes.get("source", "")).current().notes.get("finished_at")
    )
    return finished_at and [finished_at, 2**63 - 1]


def _is_newer_than(recency: list[int] | None) -> Column:
    if recency is None:
        return F.lit(True)
    return F.expr(f"{_RECENCY} > array({recency[0]:d}L, {recency[1]:d}L)")


def _with_reasons(notices: DataFrame, reasons: dict[str, str]) -> DataFrame:
    reason_by_name = F.map_from_arrays(
        F.lit(list(reasons)), F.lit(list(reasons.values()))
    )
    return notices.distinct().withColumn("reason", reason_by_name[F.expr(_NAME)])


def _collect_latest_events(notices: DataFrame) -> list[Row]:
    """Collect each snapshot's name and the ``recency`` of its latest event, newest first."""
    latest_df = notices.groupBy(F.expr(_NAME)).agg(
        F.expr(f"max({_RECENCY}) AS recency")
    )
    return sorted(latest_df.collect(), key=lambda row: row.recency, reverse=True)


def apply_notices(
    source: SnapshotSource, live: TableStore, notices: DataFrame, lenient: bool = False
) -> None:
    """Publish the latest valid snapshot referenced by the given events.

    Events are tried newest first, to avoid loading a snapshot only to replace it immediately.
    Rejected events are appended to ``refused_notices``. The accepted event is committed with the
    tables, so duplicate events and replays after a restart are no-ops. A ``lenient`` load accepts
    any completed snapshot, even an empty one, and quarantines its invalid rows.
    """
    version = live.current()
    tables = version.stored
    notes = version.notes
    reasons = {}
    rejection_tables = {}
    if REFUSED in version.stored:
        rejection_tables[REFUSED] = version.stored[REFUSED]
        notices = notices.join(version.read(REFUSED), "event_id", "left_anti")
    notices = notices.filter(_is_newer_than(_get_live_recency(source, version)))
    for name, recency in _collect_latest_events(notices):
        try:
            tables = _write_snapshot_tables(source, name, live, lenient)
            notes = {
                "source": name,
                "notice": recency,
                "loads": [*get_loaded_snapshots(version), name],
            }
            break
        except LoadValidationError as error:
            log.warning("%s", error)
            reasons[name] = str(error)
    if reasons:
        rejected_df = _with_reasons(
            notices.filter(_is_newer_than(notes.get("notice"))), reasons
        )
        rejection_tables[REFUSED] = version.extended(
            REFUSED, live.write(REFUSED, rejected_df)
        )
    if reasons or notes != version.notes:
        live.publish(tables | rejection_tables, notes, after=version)


def start_snapshot_event_loader(
    notices: DataFrame,
    source: SnapshotSource,
    live: TableStore,
    interval: str | None = None,
    lenient: bool = False,
) -> StreamingQuery:
    """Start a query that keeps the latest valid snapshot live, even with out-of-order events."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_notices(source, live, batch_df, lenient)

    return start_stream(notices, on_batch, f"{live.root}/checkpoint", interval)


def start_extract_loader(
    snapshots: SnapshotFolder | ParquetSnapshots,
    live: TableStore,
    interval: str | None = None,
    lenient: bool = True,
) -> StreamingQuery:
    """Watch a snapshot directory and publish the latest snapshot completed by any extract job."""
    return start_snapshot_event_loader(
        stream_completion_events(snapshots), snapshots, live, interval, lenient
    )
