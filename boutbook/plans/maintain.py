"""Maintenance jobs that update the live tables and stored snapshots between full loads."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.concurrency import run_concurrently
from boutbook.operators import screening
from boutbook.operators.changes import merge_matches, merge_performances
from boutbook.operators.completion import (
    classify_unpaired_performances,
    build_missing_performances,
)
from boutbook.operators.identities import (
    find_duplicate_profiles,
    merge_athletes,
    with_live_ids,
)
from boutbook.operators.removal import DeletionFilter
from boutbook.operators.repairs import (
    Erasure,
    plan_cascading_deletes,
    deduplicate_athletes,
)
from boutbook.schemas import LIVE_SCHEMAS, parse_column_types
from boutbook.sources.rewrites import revise_table
from boutbook.sources.scratch import materialize, materialize_with_metrics
from boutbook.sources.snapshots import (
    SnapshotFolder,
    SnapshotSource,
    read_existing_snapshot,
)
from boutbook.sources.store import TableStore, Version

_ATHLETE_COLUMNS = list(parse_column_types(LIVE_SCHEMAS["athlete"]))


def _delete_rows(
    store: TableStore, version: Version, filters: Mapping[str, DeletionFilter]
) -> Version:
    """Delete the matching rows and publish a new version, or return ``version`` if none match."""
    actions = {
        name: partial(revise_table, store, name, version.stored[name], deletion_filter)
        for name, deletion_filter in filters.items()
    }
    updated_tables = version.stored | run_concurrently(store.spark, actions)
    return (
        version
        if updated_tables == version.stored
        else store.amend(version, updated_tables)
    )


def apply_deletions(live_store: TableStore, requests: DataFrame) -> Version:
    """Delete the requested athletes and matches from the live tables and publish the result.

    Only files that contain affected rows are rewritten; ``TableStore.unreferenced_paths`` then
    lists the superseded files.
    """
    version = live_store.current()
    return _delete_rows(
        live_store, version, plan_cascading_deletes(version.tables(), requests)
    )


def erase_from_snapshots(
    snapshots: SnapshotFolder, requests: DataFrame, live_athlete: DataFrame
) -> list[str]:
    """Delete the requested rows from all snapshots and return the names of those affected.

    ``live_athlete`` is the live table that the requested ids refer to, so run this before
    ``apply_deletions``. Deleted rows remain in the files of earlier versions, which
    ``SnapshotFolder.unreferenced_paths`` lists.
    """
    erasure = Erasure.requested(requests, live_athlete)

    def erase_from_snapshot(name: str) -> bool:
        store = snapshots.store(name)
        version = store.current()
        return (
            _delete_rows(store, version, erasure.removals(version.tables())) != version
        )

    results = run_concurrently(
        snapshots.spark,
        {name: partial(erase_from_snapshot, name) for name in snapshots.names()},
    )
    return [name for name, changed in results.items() if changed]


def complete_matches(live_store: TableStore, page_rows: DataFrame) -> Version:
    """Backfill the missing performance of one-sided matches from the valid rows of stored pages.

    New rows are appended without rewriting existing ones. The ``completions`` audit table records
    the ``outcome`` for the ``id`` of each unpaired performance, and 'added' for each new one.
    """
    version = live_store.current()
    tables = version.tables()
    classified = materialize(classify_unpaired_performances(tables, page_rows))
    new_rows = build_missing_performances(
        classified, (tables.performance.agg(F.max("id")).first()[0] or 0) + 1
    )
    outcomes = classified.select("id", "outcome").union(
        new_rows.select("id", F.lit("added"))
    )
    changes = {"completions": outcomes}
    if not new_rows.isEmpty():
        stored_table = version.stored["performance"]
        changes["performance"] = revise_table(
            live_store, "performance", stored_table, additions=new_rows
        )
    return live_store.amend(version, changes)


def deduplicate_profiles(live_store: TableStore) -> Version:
    """Deduplicate the live athletes by profile and record the id mapping in ``folded_ids``."""
    version = live_store.current()
    id_mapping = live_store.write(
        "folded_ids", find_duplicate_profiles(version.read("athlete"))
    )
    deduplicated = deduplicate_athletes(
        version.tables(), id_mapping.read(live_store.spark)
    )
    changes = {
        "athlete": deduplicated.athlete,
        "performance": deduplicated.performance,
        "folded_ids": version.extended("folded_ids", id_mapping),
    }
    return live_store.amend(version, changes)


def merge_snapshot_athletes(
    source: SnapshotSource, snapshot_name: str, live_store: TableStore
) -> Version:
    """Upsert a snapshot's athletes into the live table, preserving the ids of existing athletes.

    The ``athlete_merge`` audit table records each athlete's ``snapshot_id`` and ``outcome``.
    """
    version = live_store.current()
    merged = materialize(
        merge_athletes(version.read("athlete"), source.read(snapshot_name).athlete)
    )
    athlete = merged.select(*_ATHLETE_COLUMNS)
    audit = merged.select("id", "snapshot_id", "outcome")
    return live_store.amend(version, {"athlete": athlete, "athlete_merge": audit})


def read_matches_with_lineage(version: Version) -> DataFrame:
    """Read the live matches with ``changed_in``, the last merged snapshot that changed each one."""
    if "match_changes" not in version.stored:
        return version.read("match").withColumn(
            "changed_in", F.lit(None).cast("string")
        )
    return version.read("match").join(version.read("match_changes"), "id", "left")


def _prepare_matches_for_merge(match: DataFrame) -> tuple[DataFrame, str]:
    """Return a snapshot's valid matches and their checksum for change detection."""
    accepted = screening.accepted_matches(match)
    row_hash = F.xxhash64(F.to_json(F.struct(*accepted.columns))).cast("decimal(28)")
    accepted, metrics = materialize_with_metrics(
        accepted, total=F.sum(row_hash).cast("string")
    )
    return accepted, metrics["total"] or ""


def merge_snapshot_matches(
    source: SnapshotSource, snapshot_names: Sequence[str], live_store: TableStore
) -> Version:
    """Upsert the matches from the given snapshots into the live table, in order.

    Each merge is published before the next starts. Processing begins at the first snapshot that is
    new or has changed since it was merged; all later snapshots are reapplied so that they still
    take precedence. Rejected rows are appended to ``match_quarantine``.
    """
    version = live_store.current()
    merge_started = False
    snapshot_matches = {name: source.read(name).match for name in snapshot_names}
    actions = {
        name: partial(_prepare_matches_for_merge, match)
        for name, match in snapshot_matches.items()
    }
    for name, (accepted, checksum) in run_concurrently(
        live_store.spark, actions
    ).items():
        merged_checksums = version.notes.get("merged_contents", {})
        has_changed = merged_checksums.get(name) != checksum
        if not (merge_started := merge_started or has_changed):
            continue
        merged = merge_matches(read_matches_with_lineage(version), accepted, name)
        lineage = merged.filter("changed_in IS NOT NULL").select("id", "changed_in")
        tables = {"match": merged.drop("changed_in"), "match_changes": lineage}
        if has_changed:
            rejected = screening.rejected_matches(snapshot_matches[name], accepted)
            written = live_store.write(
                "match_quarantine", rejected.withColumn("snapshot", F.lit(name))
            )
            tables["match_quarantine"] = version.extended("match_quarantine", written)
        version = live_store.amend(
            version, tables, {"merged_contents": merged_checksums | {name: checksum}}
        )
    return version


def merge_snapshot(
    source: SnapshotSource, snapshot_name: str, live_store: TableStore
) -> Version:
    """Upsert a snapshot's valid rows into all three live tables, preserving existing ids.

    Invalid rows and performances with a missing foreign key are published as ``quarantine``. The
    merge is idempotent. A missing or empty snapshot raises an error.
    """
    snapshot = read_existing_snapshot(source, snapshot_name)
    version = live_store.current()
    live_tables = version.tables()
    accepted = screening.accepted_rows(snapshot)
    athlete = merge_athletes(live_tables.athlete, accepted.athlete).select(
        *_ATHLETE_COLUMNS
    )
    athlete = live_store.write("athlete", athlete)
    valid_performances = accepted.performance.dropna(subset=["athlete_id", "match_id"])
    remapped = with_live_ids(
        valid_performances, accepted.athlete, athlete.read(live_store.spark)
    )
    unchanged_matches = live_tables.match.join(accepted.match, "id", "left_anti")
    tables = {
        "athlete": athlete,
        "match": unchanged_matches.unionByName(accepted.match),
        "performance": merge_performances(live_tables.performance, remapped),
        "quarantine": screening.rejected_rows(
            snapshot, accepted.athlete, accepted.match, require_references=True
        ),
    }
    return live_store.amend(version, tables)
