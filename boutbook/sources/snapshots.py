"""Snapshot storage: the three raw tables written by one crawl, before casting or validation."""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.concurrency import run_concurrently
from boutbook.errors import LoadValidationError, IncompleteSnapshotError
from boutbook.schemas import SNAPSHOT_SCHEMAS
from boutbook.sources.filesystem import FileSystem
from boutbook.sources.plain import write_and_commit
from boutbook.sources.scratch import new_scratch_path
from boutbook.sources.store import StoredTable, TableStore, find_unreferenced_paths
from boutbook.tables import Tables, stack_tables

# Directory alongside the snapshots where prepared pages are cached for reuse across extracts.
RETAINED_PAGES_DIR = "_pages"


def resolve_snapshot_name(name: str | None = None, run_date: date | None = None) -> str:
    """Return ``name`` if given, otherwise the run date (today by default) as YYYY-MM-DD."""
    return (run_date or date.today()).isoformat() if name is None else name


def _build_completion_metadata(name: str) -> dict[str, str | int]:
    """Build the metadata for a completion marker. ``finished_at`` is in epoch microseconds."""
    return {"snapshot": name, "finished_at": time.time_ns() // 1000}


class SnapshotSource(Protocol):
    def read(self, name: str) -> Tables:
        """Read the tables of the named snapshot."""


def read_existing_snapshot(source: SnapshotSource, name: str) -> Tables:
    """Read the tables of a snapshot, raising an error if the name is unknown.

    Directory sources can tell an empty snapshot from a missing one. An archive cannot, so there a
    snapshot with no rows is treated as unknown.
    """
    snapshot = source.read(name)
    if isinstance(source, SnapshotArchive) and all(
        table.isEmpty() for table in snapshot
    ):
        raise LoadValidationError(name, {"unknown_snapshot": 1})
    return snapshot


@dataclass(frozen=True)
class SnapshotArchive:
    """Multiple snapshots stored in three tables and identified by a ``snapshot`` column."""

    tables: Tables

    def read(self, name: str) -> Tables:
        is_in_snapshot = F.col("snapshot") == name
        return Tables(
            *(table.filter(is_in_snapshot).drop("snapshot") for table in self.tables)
        )


@dataclass(frozen=True)
class ParquetSnapshots:
    """Snapshots in the layout used by external tools: ``<root>/<name>/<table>.parquet``."""

    spark: SparkSession
    root: str

    @property
    def finish_marks(self) -> str:
        """A glob matching the snapshots' JSON completion markers."""
        return f"{self.root}/_finished/*.json"

    def folder(self, name: str) -> str:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot be the name of a folder")
        return f"{self.root}/{name}"

    def read(self, name: str) -> Tables:
        paths = {
            table: f"{self.folder(name)}/{table}.parquet" for table in SNAPSHOT_SCHEMAS
        }
        if not all(map(FileSystem(self.spark, self.root).exists, paths.values())):
            raise IncompleteSnapshotError(
                f"{self.root} lacks a table of snapshot {name!r}"
            )
        stored_tables = (
            StoredTable([path], SNAPSHOT_SCHEMAS[table])
            for table, path in paths.items()
        )
        return Tables(*(table.read(self.spark) for table in stored_tables))

    def write(
        self, name: str, tables: Tables, extras: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Write a snapshot, replacing any existing one with the same name."""
        frames = {**tables.by_name(), **(extras or {})}
        writers = {
            f"{table}.parquet": frame.write.parquet for table, frame in frames.items()
        }
        write_and_commit(self.spark, self.folder(name), writers)
        marker_path = f"{self.root}/_finished/{uuid4().hex}.json"
        content = {"notes": _build_completion_metadata(name)}
        FileSystem(self.spark, self.root).create_text(marker_path, json.dumps(content))


@dataclass(frozen=True)
class SnapshotFolder:
    """Snapshots stored in one subdirectory per name. A snapshot is complete once published."""

    spark: SparkSession
    root: str

    @property
    def finish_marks(self) -> str:
        """A glob matching the snapshots' JSON completion markers."""
        return f"{self.root}/snapshot-*/versions/*.json"

    def store(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/snapshot-{quote(name, safe='')}")

    def is_finished(self, name: str) -> bool:
        return self.store(name).current().exists

    def names(self) -> list[str]:
        """Return the sorted names of the completed snapshots."""
        folders = FileSystem(self.spark, self.root).children(self.root)
        names = (
            unquote(f.removeprefix("snapshot-"))
            for f in folders
            if f.startswith("snapshot-")
        )
        return sorted(filter(self.is_finished, names))

    def read(self, name: str) -> Tables:
        version = self.store(name).current()
        if not version.exists:
            raise IncompleteSnapshotError(
                f"{self.root} has no finished snapshot {name!r}"
            )
        return version.tables()

    def write(
        self, name: str, tables: Tables, extras: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Write a snapshot, fully replacing any with the same name and leaving others unchanged."""
        store = self.store(name)
        stored_tables = store.write_all({**tables.by_name(), **(extras or {})})
        store.publish(stored_tables, _build_completion_metadata(name))

    def unreferenced_paths(self, kept_versions: int = 1) -> list[str]:
        """Return ``TableStore.unreferenced_paths`` for all stores, including unpacked snapshots."""
        fs = FileSystem(self.spark, self.root)
        unpacked_dir = f"{self.root}/unpacked/tables"
        cache_roots = (
            f"{self.root}/{RETAINED_PAGES_DIR}/{kind}" for kind in ("parsed", "shelved")
        )
        stores = [
            *map(self.store, self.names()),
            *(TableStore(self.spark, root) for root in cache_roots),
        ]
        unreferenced = [
            path for store in stores for path in store.unreferenced_paths(kept_versions)
        ]
        partition_paths = [
            fs.uri(f"{unpacked_dir}/{table}/{partition}")
            for table in fs.children(unpacked_dir)
            for partition in fs.children(f"{unpacked_dir}/{table}")
            if partition.startswith("part=")
        ]
        retained_tables = [
            table for store in stores for table in store.kept_tables(kept_versions)
        ]
        return sorted(
            map(
                fs.uri,
                unreferenced
                + find_unreferenced_paths(fs, partition_paths, retained_tables),
            )
        )

    def unpack(self, archive: SnapshotArchive) -> list[str]:
        """Store every snapshot of an archive under its own name, and return the names.

        Each table is written in one pass, partitioned by snapshot, rather than once per snapshot.
        """
        # Hex-encode snapshot names so that partition directory names never need escaping.
        partition_key = F.expr("concat('x', hex(snapshot))")
        tables = archive.tables.by_name()
        unpacked_store = TableStore(self.spark, f"{self.root}/unpacked")
        actions = {
            name: partial(
                unpacked_store.write,
                name,
                table.withColumn("part", partition_key),
                ["part"],
            )
            for name, table in tables.items()
        }
        # Collects only one row per snapshot to the driver.
        actions["contents"] = (
            stack_tables(tables)
            .groupBy("snapshot")
            .agg(
                partition_key.alias("part"), F.collect_set("table_name").alias("filled")
            )
            .collect
        )
        results = run_concurrently(self.spark, actions)
        base_version = unpacked_store.current()
        unpacked_store.amend(
            base_version,
            {name: base_version.extended(name, results[name]) for name in tables},
        )

        def publish_snapshot(
            snapshot: str, partition: str, nonempty_tables: list[str]
        ) -> None:
            snapshot_tables = {
                name: (
                    StoredTable(
                        [f"{results[name].paths[0]}/part={partition}"],
                        SNAPSHOT_SCHEMAS[name],
                    )
                    if name in nonempty_tables
                    else table.drop("snapshot").limit(0)
                )
                for name, table in tables.items()
            }
            self.store(snapshot).publish(
                snapshot_tables, _build_completion_metadata(snapshot)
            )

        publish_actions = {
            row.snapshot: partial(publish_snapshot, *row) for row in results["contents"]
        }
        return sorted(run_concurrently(self.spark, publish_actions))


def create_scratch_snapshot_folder(spark: SparkSession) -> SnapshotFolder:
    """Create an empty ``SnapshotFolder`` in the cluster's shared directory."""
    return SnapshotFolder(spark, new_scratch_path(spark, "snapshots"))
