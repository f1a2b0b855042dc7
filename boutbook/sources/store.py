"""Atomic multi-table commits.

Spark has no cross-table transactions, so a job writes its tables to new directories and then
creates a small numbered manifest that references them. Readers use the latest manifest::

    <root>/tables/<table>-<token>/part-*.parquet
    <root>/versions/0000000001.json

An interrupted job leaves the previous version current, and unchanged tables are referenced again
instead of copied. Nothing is ever overwritten or deleted, so concurrent readers are unaffected.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.concurrency import run_concurrently
from boutbook.errors import BoutbookError, ConcurrentPublishError
from boutbook.sources.buckets import BucketSpec, sql_string
from boutbook.sources.filesystem import FileSystem
from boutbook.sources.scratch import new_scratch_path
from boutbook.tables import TABLE_NAMES, Tables, union_all

FILE_NAME_COLUMN = "_file_name"


def is_in_files(file_names: Sequence[str]) -> Column:
    """Build an IN predicate on ``FILE_NAME_COLUMN``. Scans apply it before opening a file."""
    return F.expr(
        f"{FILE_NAME_COLUMN} IN ({', '.join(map(sql_string, file_names))})"
        if file_names
        else "false"
    )


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: data paths, read settings and superseded files to skip."""

    paths: list[str]
    schema: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    partitioned: bool = False
    buckets: BucketSpec | None = None
    superseded: list[str] = field(default_factory=list)

    def _scans(self, spark: SparkSession) -> list[DataFrame]:
        if self.buckets:
            return [self.buckets.read(spark, self.paths, self.schema)]
        # Spark discovers partitions under only one root at a time.
        roots = self.paths if self.partitioned else [self.paths]
        return [
            spark.read.load(root, self.format, self.schema, **self.options)
            for root in roots
        ]

    def read(self, spark: SparkSession, with_file_name: bool = False) -> DataFrame:
        if not (self.superseded or with_file_name):
            return union_all(self._scans(spark))
        file_name_expr = f"_metadata.file_name AS {FILE_NAME_COLUMN}"
        df = union_all(
            scan.selectExpr("*", file_name_expr) for scan in self._scans(spark)
        )
        df = df.filter(~is_in_files(self.superseded))
        return df if with_file_name else df.drop(FILE_NAME_COLUMN)

    def with_paths(self, paths: list[str]) -> "StoredTable":
        return replace(self, paths=paths)


def find_unreferenced_paths(
    fs: FileSystem, directories: list[str], tables: list[StoredTable]
) -> list[str]:
    """Return unreferenced directories, and files superseded in every table that references them."""
    unreferenced = []
    for directory in directories:
        superseded_sets = [
            set(table.superseded) for table in tables if directory in table.paths
        ]
        if not superseded_sets:
            unreferenced.append(directory)
        elif superseded_names := set.intersection(*superseded_sets):
            unreferenced += [
                f"{directory}/{name}"
                for name in fs.children(directory)
                if name in superseded_names
            ]
    return unreferenced


@dataclass(frozen=True)
class Version:
    """A consistent set of tables, with the metadata recorded by the publishing job."""

    spark: SparkSession = field(repr=False, compare=False)
    number: int = 0
    stored: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.number > 0

    def read(self, name: str) -> DataFrame:
        if name not in self.stored:
            raise BoutbookError(
                f"no table {name!r} is published; there are {list(self.stored)}"
            )
        return self.stored[name].read(self.spark)

    def tables(self) -> Tables:
        return Tables(*map(self.read, TABLE_NAMES))

    def extended(self, name: str, new_part: StoredTable) -> StoredTable:
        """Return the table with the paths of ``new_part`` appended. It need not exist yet."""
        existing_paths = self.stored[name].paths if name in self.stored else []
        return new_part.with_paths(existing_paths + new_part.paths)


class TableStore:
    """A directory of tables that are committed atomically. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    def _to_marker(self, table: StoredTable) -> dict[str, Any]:
        """Build a manifest entry. Paths in the store are relative, so it can be moved or copied."""
        root_prefix = f"{self.root}/"
        paths = [
            (
                f"./{path.removeprefix(root_prefix)}"
                if path.startswith(root_prefix)
                else self._files.uri(path)
            )
            for path in table.paths
        ]
        return asdict(table.with_paths(paths))

    def _from_marker(self, entry: dict[str, Any]) -> StoredTable:
        paths = [
            self.root + path[1:] if path.startswith("./") else path
            for path in entry["paths"]
        ]
        buckets = entry.get("buckets") and BucketSpec(**entry["buckets"])
        return StoredTable(**entry | {"paths": paths, "buckets": buckets})

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been published."""
        manifest_path = self._files.last_match(f"{self.root}/versions/*.json")
        return (
            Version(self.spark)
            if manifest_path is None
            else self._version(manifest_path)
        )

    def _version(self, manifest_path: str) -> Version:
        manifest = json.loads(self._files.read_text(manifest_path))
        stored = {
            name: self._from_marker(entry) for name, entry in manifest["tables"].items()
        }
        return Version(self.spark, manifest["number"], stored, manifest["notes"])

    def kept_tables(self, kept_versions: int = 1) -> list[StoredTable]:
        """Return the tables referenced by the latest ``kept_versions`` versions."""
        if kept_versions < 1:
            raise ValueError("the version in force must be kept")
        manifests = [
            m
            for m in self._files.children(f"{self.root}/versions")
            if m.endswith(".json")
        ]
        retained = [
            self._version(f"{self.root}/versions/{m}")
            for m in manifests[-kept_versions:]
        ]
        return [table for version in retained for table in version.stored.values()]

    def unreferenced_paths(self, kept_versions: int = 1) -> list[str]:
        """Return paths that no retained version references, including the state of past crawls.

        These are safe to delete as long as no job is writing to the store.
        """
        parent_dirs = (f"{self.root}/{subdir}" for subdir in ("crawls", "tables"))
        paths = {
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in self._files.children(parent)
        }
        paths = sorted(paths - {self.progress_folder()})
        return find_unreferenced_paths(
            self._files, paths, self.kept_tables(kept_versions)
        )

    def progress_folder(self) -> str:
        """Return the directory that holds crawl state until the next version is published."""
        return f"{self.root}/crawls/{self.current().number + 1}"

    def new_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}-{uuid4().hex}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> StoredTable:
        """Stage a table. It is not visible to readers until it is published."""
        path = self.new_path(name)
        schema = df.schema.toNullable().toDDL()
        if buckets:
            buckets.write(df, path, schema)
        else:
            df.write.parquet(path, partitionBy=list(partition_by) or None)
        return StoredTable(
            [path], schema, partitioned=bool(partition_by), buckets=buckets
        )

    def write_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        write_tasks = {name: partial(self.write, name, df) for name, df in dfs.items()}
        return run_concurrently(self.spark, write_tasks)

    def publish(
        self,
        tables: Mapping[str, DataFrame | StoredTable],
        notes: Mapping[str, Any] | None = None,
        after: Version | None = None,
    ) -> Version:
        """Commit exactly these tables as the successor of ``after`` (default: current version)."""
        number = (after or self.current()).number + 1
        dfs = {
            name: table
            for name, table in tables.items()
            if isinstance(table, DataFrame)
        }
        stored = {**tables, **self.write_all(dfs)}
        version = Version(self.spark, number, stored, dict(notes or {}))
        manifest = {
            "number": number,
            "tables": {name: self._to_marker(table) for name, table in stored.items()},
            "notes": version.notes,
        }
        try:
            self._files.create_text(
                f"{self.root}/versions/{number:010}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.root} already has a version {number}"
            ) from error
        return version

    def amend(
        self,
        version: Version,
        tables: Mapping[str, DataFrame | StoredTable],
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Publish the successor of ``version``, replacing only the given tables and notes."""
        merged_notes = {**version.notes, **(notes or {})}
        return self.publish({**version.stored, **tables}, merged_notes, after=version)


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store in the cluster's shared scratch directory."""
    return TableStore(spark, new_scratch_path(spark, label))
