"""Monthly pipeline: extract a snapshot from stored pages, load it and build the athlete report."""

from datetime import date

from pyspark.sql import DataFrame

from boutbook.errors import LoadValidationError
from boutbook.plans.extract import StoredSite, extract_snapshot
from boutbook.plans.load import load_snapshot, load_with_quarantine
from boutbook.reports.records import athlete_records
from boutbook.sources.snapshots import SnapshotFolder, resolve_snapshot_name
from boutbook.sources.store import TableStore

REPORT_TABLE = "monthly_report"


def _reject_malformed_snapshot(snapshots: SnapshotFolder, name: str) -> None:
    """Raise ``LoadValidationError`` if the snapshot's crawl quarantined any rows."""
    version = snapshots.store(name).current()
    if "quarantine" in version.stored:
        error_counts = dict(
            version.read("quarantine").groupBy("reason").count().collect()
        )
        if error_counts:
            raise LoadValidationError(name, error_counts)


def refresh(
    site: StoredSite,
    snapshots: SnapshotFolder,
    live_store: TableStore,
    run_date: date,
    name: str | None = None,
    cap: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the live tables and publish the athlete records with them as ``REPORT_TABLE``.

    A completed snapshot with the run's name is reused, so a restart doesn't crawl again.
    Invalid rows are quarantined. Strict mode instead rejects a snapshot that fails validation or
    was extracted from pages with malformed rows.
    """
    name = resolve_snapshot_name(name, run_date)
    if not snapshots.is_finished(name):
        extract_snapshot(site, snapshots, name, cap)
    if strict:
        _reject_malformed_snapshot(snapshots, name)
    load_fn = load_snapshot if strict else load_with_quarantine
    version = load_fn(snapshots, name, live_store)
    return live_store.amend(
        version, {REPORT_TABLE: athlete_records(version.tables())}
    ).read(REPORT_TABLE)
