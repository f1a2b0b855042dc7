"""Queries that load, export or modify stored tables. Most return a union of those tables."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.errors import LoadValidationError
from boutbook.plans import load, maintain
from boutbook.plans.migrate import V1_SCHEMAS, migrate
from boutbook.queries.pages import read_stored_site
from boutbook.schemas import LIVE_SCHEMAS
from boutbook.sources.catalog import (
    read_live_tables,
    read_table,
    read_snapshot_archive,
    create_trial_store,
)
from boutbook.sources.csv_tables import read_csv_tables, write_csv_tables
from boutbook.sources.database import Database, embedded_database
from boutbook.sources.scratch import materialize, new_scratch_path
from boutbook.sources.snapshots import (
    SnapshotFolder,
    create_scratch_snapshot_folder,
    resolve_snapshot_name,
)
from boutbook.sources.store import StoredTable, Version, create_scratch_store
from boutbook.tables import stack_tables, union_all

log = logging.getLogger(__name__)

# Default snapshots for the queries: three full monthly crawls.
MARCH, APRIL, MAY = FULL_CRAWLS = ("2025-03-01", "2025-04-01", "2025-05-01")


@contextmanager
def _suppress_load_rejection() -> Iterator[None]:
    """Log a rejected load and continue, since it leaves the tables unchanged.

    The default snapshots may be missing from a data directory. Any other unknown name raises.
    """
    try:
        yield
    except LoadValidationError as error:
        if "unknown_snapshot" in error.faults and error.source not in FULL_CRAWLS:
            raise
        log.warning("%s", error)


def union_version_tables(version: Version) -> DataFrame:
    return stack_tables(version.tables().by_name())


def union_tables_with_source(version: Version) -> DataFrame:
    """Union the tables and add a ``source`` column naming the snapshot they were loaded from."""
    return union_version_tables(version).withColumn(
        "source", F.lit(version.notes.get("source")).cast("string")
    )


def load_parquet_snapshot(
    spark: SparkSession, data_dir: str, names: Sequence[str] = (APRIL, MAY)
) -> DataFrame:
    """Overwrite the live tables with each snapshot in order, skipping rejected snapshots."""
    archive = read_snapshot_archive(spark, data_dir)
    live_store = create_trial_store(spark, data_dir)
    for name in names:
        with _suppress_load_rejection():
            load.load_snapshot(archive, name, live_store)
    return union_tables_with_source(live_store.current())


def load_snapshot_with_quarantine(
    spark: SparkSession, data_dir: str, name: str = MAY
) -> DataFrame:
    """Load a snapshot's valid rows and quarantine the invalid ones."""
    live_store = create_scratch_store(spark, "live")
    live_store.publish(
        {table: StoredTable([], schema) for table, schema in LIVE_SCHEMAS.items()}
    )
    with _suppress_load_rejection():
        load.load_with_quarantine(
            read_snapshot_archive(spark, data_dir), name, live_store
        )
    return union_version_tables(live_store.current())


def load_sql_database(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (MARCH, APRIL),
    url: str | None = None,
) -> DataFrame:
    """Load snapshots in order into a database (embedded by default) and read the tables back."""
    archive = read_snapshot_archive(spark, data_dir)
    with (
        nullcontext(Database(spark, url)) if url else embedded_database(spark)
    ) as database:
        database.create_tables()
        for name in names:
            with _suppress_load_rejection():
                load.load_database(archive, name, database)
        return materialize(stack_tables(database.tables().by_name()))


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live tables as CSV, and read the files back."""
    output_dir = new_scratch_path(spark, "csv")
    write_csv_tables(spark, output_dir, read_live_tables(spark, data_dir).by_name())
    return stack_tables(read_csv_tables(spark, output_dir, LIVE_SCHEMAS).by_name())


def _read_snapshot_unions(folder: SnapshotFolder) -> list[DataFrame]:
    return [
        stack_tables(folder.read(name).by_name()).select(
            F.lit(name).alias("snapshot"), "*"
        )
        for name in folder.names()
    ]


def snapshot_overwrite(
    spark: SparkSession,
    data_dir: str,
    rerun: str = "2025-05-03",
    run_date: date = date(2025, 5, 1),
) -> DataFrame:
    """Write all snapshots, overwrite the ``run_date`` snapshot with ``rerun``, and read them back."""
    archive = read_snapshot_archive(spark, data_dir)
    folder = create_scratch_snapshot_folder(spark)
    folder.unpack(archive)
    folder.write(resolve_snapshot_name(run_date=run_date), archive.read(rerun))
    return union_all(_read_snapshot_unions(folder))


def erase_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested athletes and matches from all snapshots so no load can restore them."""
    archive = read_snapshot_archive(spark, data_dir)
    folder = create_scratch_snapshot_folder(spark)
    folder.unpack(archive)
    delete_requests = read_table(spark, data_dir, "delete_requests")
    maintain.erase_from_snapshots(
        folder, delete_requests, read_table(spark, data_dir, "db_athlete")
    )
    empty_df = (
        stack_tables(archive.tables.by_name())
        .selectExpr("snapshot", "* EXCEPT (snapshot)")
        .limit(0)
    )
    return union_all([empty_df, *_read_snapshot_unions(folder)])


def migrate_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the live tables back to the four tables of schema version 1."""
    version = migrate(create_trial_store(spark, data_dir), target=1)
    return stack_tables({name: version.read(name) for name in V1_SCHEMAS})


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested athletes and matches, cascading to their performances."""
    delete_requests = read_table(spark, data_dir, "delete_requests")
    return union_version_tables(
        maintain.apply_deletions(create_trial_store(spark, data_dir), delete_requests)
    )


def complete_one_sided_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing side of one-sided matches from stored pages and return all performances."""
    match_rows = read_stored_site(spark, data_dir).rows()
    version = maintain.complete_matches(create_trial_store(spark, data_dir), match_rows)
    return version.read("performance").join(version.read("completions"), "id", "left")


def merge_duplicate_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate athletes by profile URL and remap their performances to the surviving id."""
    return union_version_tables(
        maintain.deduplicate_profiles(create_trial_store(spark, data_dir))
    )


def merge_athletes_stable_ids(
    spark: SparkSession, data_dir: str, name: str = APRIL
) -> DataFrame:
    """Upsert a snapshot into the athlete table, preserving existing ids, and return the table."""
    archive = read_snapshot_archive(spark, data_dir)
    live_store = create_trial_store(spark, data_dir)
    version = maintain.merge_snapshot_athletes(archive, name, live_store)
    return version.read("athlete").join(version.read("athlete_merge"), "id")


def upsert_matches(
    spark: SparkSession, data_dir: str, names: Sequence[str] = FULL_CRAWLS
) -> DataFrame:
    """Upsert snapshots into the match table by id and return the table."""
    archive = read_snapshot_archive(spark, data_dir)
    live_store = create_trial_store(spark, data_dir)
    return maintain.read_matches_with_lineage(
        maintain.merge_snapshot_matches(archive, names, live_store)
    )


def merge_snapshot_into_live(
    spark: SparkSession, data_dir: str, name: str = MAY
) -> DataFrame:
    """Merge a snapshot into all three live tables. A rejected snapshot leaves them unchanged."""
    live_store = create_trial_store(spark, data_dir)
    with _suppress_load_rejection():
        maintain.merge_snapshot(
            read_snapshot_archive(spark, data_dir), name, live_store
        )
    return union_version_tables(live_store.current())
