"""Register live tables in the SQL catalog, so that reports need no path or version marker."""

from collections.abc import Mapping
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from boutbook.errors import BoutbookError
from boutbook.sources.buckets import build_path_glob, sql_string
from boutbook.sources.store import StoredTable, TableStore, Version

# Table names across all schema versions.
CATALOG_TABLE_NAMES = ("athlete", "url", "match", "performance")

_OWNERSHIP_MARKER = "Kept by boutbook as"
_VIEW_OWNERSHIP_MARKER = f"{_OWNERSHIP_MARKER} a view of"


def _get_backing_table_names(name: str) -> list[str]:
    """Return a view's two backing table names. They alternate, so the view switches atomically."""
    return [f"_{name}_files_a", f"_{name}_files_b"]


class CatalogTableStore(TableStore):
    """A store that exposes its live tables as ``<namespace>.athlete``, ``.match`` and so on.

    The catalog entries are external tables that are repointed after each version is published.
    Until then they return the old rows, and dropping one deletes no files. The catalog is updated
    one table at a time, so only ``current()`` guarantees a consistent version across tables.

    Deletes and appends cost no more than in any other store: a table's location is a glob over all
    its directories, and a table with superseded files is exposed as a view that filters them out.

    Opening the store syncs the catalog, which covers both interrupted runs and sessions without a
    persistent catalog. Other tables in the namespace are never modified; if one has a conflicting
    name, opening the store fails.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        super().__init__(spark, root)
        self.namespace = "`" + namespace.replace("`", "``") + "`"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        self._definitions()
        if (version := self.current()).exists:
            self._show(version)

    def _definition(self, name: str) -> str:
        """Return the definition stored in a catalog entry's comment, or '' if there is no entry."""
        catalog = self.spark.catalog
        full_name = f"{self.namespace}.{name}"
        if not catalog.tableExists(full_name):
            return ""
        table = catalog.getTable(full_name)
        comment = table.description or ""
        if table.tableType not in ("EXTERNAL", "VIEW") or not comment.startswith(
            _OWNERSHIP_MARKER
        ):
            raise BoutbookError(
                f"{full_name} exists, and is not a table of this library"
            )
        return comment

    def _definitions(self) -> dict[str, str]:
        return {
            entry: self._definition(entry)
            for name in CATALOG_TABLE_NAMES
            for entry in (name, *_get_backing_table_names(name))
        }

    def names(self) -> list[str]:
        """Return the names of the live tables currently registered in the catalog."""
        return list(filter(self._definition, CATALOG_TABLE_NAMES))

    def _drop(self, name: str, definition: str) -> None:
        if definition:
            object_type = (
                "VIEW" if definition.startswith(_VIEW_OWNERSHIP_MARKER) else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {self.namespace}.{name}")

    def _as_table(self, name: str, table: StoredTable, definition: str) -> None:
        full_name = f"{self.namespace}.{name}"
        uri = self._files.uri(build_path_glob(table.paths))
        table_ddl = f"({table.schema}) USING parquet {table.buckets.clause() if table.buckets else ''}"
        comment = f"{_OWNERSHIP_MARKER} {table_ddl}"
        location = f"LOCATION {sql_string(uri)}"
        if comment == definition:
            self.spark.sql(f"ALTER TABLE {full_name} SET {location}")
        else:
            self._drop(name, definition)
            create_sql = f"CREATE TABLE {full_name} {table_ddl}"
            self.spark.sql(f"{create_sql} COMMENT {sql_string(comment)} {location}")

    def _as_view(
        self, name: str, backing_table: str, excluded_files: list[str], definition: str
    ) -> None:
        if not definition.startswith(_VIEW_OWNERSHIP_MARKER):
            self._drop(name, definition)
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.namespace}.{name} COMMENT '{_VIEW_OWNERSHIP_MARKER} {backing_table}' AS
                SELECT * FROM {self.namespace}.{backing_table}
                WHERE _metadata.file_name NOT IN ({", ".join(map(sql_string, excluded_files))})"""
        )

    def _point(
        self, name: str, table: StoredTable | None, definitions: Mapping[str, str]
    ) -> None:
        definition = definitions[name]
        unused_tables = _get_backing_table_names(name)
        if table is None:
            self._drop(name, definition)
        elif table.superseded:
            backing_table = next(
                entry for entry in unused_tables if not definition.endswith(entry)
            )
            unused_tables.remove(backing_table)
            self._as_table(backing_table, table, definitions[backing_table])
            self._as_view(name, backing_table, table.superseded, definition)
        else:
            self._as_table(name, table, definition)
        for entry in unused_tables:
            self._drop(entry, definitions[entry])

    def _show(self, version: Version) -> None:
        definitions = self._definitions()
        for name, table in self._gathered(version.stored).items():
            self._point(name, table, definitions)

    def _gathered(self, tables: Mapping[str, Any]) -> dict[str, Any]:
        """Consolidate each catalog table under one parent directory, so one location covers it.

        This only rewrites tables that were registered from an external path and modified since.
        """
        consolidated = {name: tables.get(name) for name in CATALOG_TABLE_NAMES}
        for name, table in consolidated.items():
            if (
                isinstance(table, StoredTable)
                and len(set(map(dirname, table.paths))) != 1
            ):
                consolidated[name] = self.write(
                    name, table.read(self.spark), buckets=table.buckets
                )
        return consolidated

    def publish(
        self,
        tables: Mapping[str, DataFrame | StoredTable],
        metadata: Mapping[str, Any] | None = None,
        after: Version | None = None,
    ) -> Version:
        """Publish the tables and sync the catalog. If the sync fails, roll the catalog back."""
        base_version = after or self.current()
        catalog_tables = {
            name: table
            for name, table in self._gathered(tables).items()
            if table is not None
        }
        version = super().publish({**tables, **catalog_tables}, metadata, base_version)
        try:
            self._show(version)
        except BaseException:
            self._show(base_version)
            raise
        return version
