"""Queries that validate and compare snapshots and delivered files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boutbook.operators import integrity
from boutbook.operators.casting import cast_matches
from boutbook.operators.changes import diff_matches
from boutbook.operators.csv_records import (
    find_invalid_records,
    parse_records,
    split_files,
)
from boutbook.operators.drift import compute_value_drift
from boutbook.operators.identities import build_crosswalk
from boutbook.operators.screening import accepted_matches, accepted_rows
from boutbook.plans.derived import publish_match_versions
from boutbook.queries.loads import APRIL, FULL_CRAWLS, MARCH
from boutbook.reports.records import diff_records
from boutbook.schemas import MATCH_FIELDS
from boutbook.sources.catalog import read_live_tables, read_table, read_snapshot_archive
from boutbook.sources.store import create_scratch_store


def coerce_match_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the id and year of every snapshot match, reporting any failed cast in ``error``."""
    matches = cast_matches(read_table(spark, data_dir, "snap_match"))
    return matches.select(
        "snapshot", "id_text", "year_text", "id", *MATCH_FIELDS, "error"
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null ids, duplicate ids and null names in every snapshot."""
    return integrity.find_key_violations(
        read_snapshot_archive(spark, data_dir).tables, ["snapshot"]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling athlete and match references in each snapshot's performances."""
    return integrity.find_dangling_references(
        read_snapshot_archive(spark, data_dir).tables, ["snapshot"]
    )


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all snapshots with their row counts and whether they are finished and loadable."""
    events = read_table(spark, data_dir, "snap_events")
    return integrity.catalog_snapshots(
        read_snapshot_archive(spark, data_dir).tables, events
    )


def snapshot_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field distribution drift between each snapshot and the live tables."""
    return compute_value_drift(
        read_snapshot_archive(spark, data_dir).tables, read_live_tables(spark, data_dir)
    )


def match_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values for the same match within a snapshot."""
    return integrity.find_conflicting_fields(
        read_table(spark, data_dir, "snap_match"), ["snapshot"]
    )


def match_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live matches without exactly two opposing performances; no constraint enforces this."""
    live = read_live_tables(spark, data_dir)
    return integrity.find_invalid_pairings(live.match, live.performance)


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the delivered CSV files that could not be loaded."""
    return find_invalid_records(
        parse_records(split_files(read_table(spark, data_dir, "csv_files")))
    )


def snapshot_match_diff(
    spark: SparkSession, data_dir: str, old: str = MARCH, new: str = APRIL
) -> DataFrame:
    """Return the matches added, removed or changed between two snapshots."""
    archive = read_snapshot_archive(spark, data_dir)
    return diff_matches(
        *(accepted_matches(archive.read(name).match) for name in (old, new))
    )


def athlete_id_crosswalk(
    spark: SparkSession, data_dir: str, old: str = MARCH, new: str = APRIL
) -> DataFrame:
    """Map athlete ids between two snapshots, since every crawl reassigns them."""
    archive = read_snapshot_archive(spark, data_dir)
    return build_crosswalk(archive.read(old).athlete, archive.read(new).athlete)


def match_version_history(
    spark: SparkSession, data_dir: str, names: Sequence[str] = FULL_CRAWLS
) -> DataFrame:
    """Return each version of each match with the snapshot range it was valid for (SCD Type 2)."""
    store = create_scratch_store(spark, "versions")
    return publish_match_versions(read_snapshot_archive(spark, data_dir), names, store)


def record_changes(spark: SparkSession, data_dir: str, name: str = APRIL) -> DataFrame:
    """Preview how loading a snapshot would change the published athlete records."""
    incoming = accepted_rows(read_snapshot_archive(spark, data_dir).read(name))
    return diff_records(read_live_tables(spark, data_dir), incoming)
