"""Copy-on-write updates that rewrite only the affected files of a stored table."""

from dataclasses import replace
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame

from boutbook.operators.removal import DeletionFilter
from boutbook.sources.store import (
    FILE_NAME_COLUMN,
    StoredTable,
    TableStore,
    is_in_files,
)
from boutbook.tables import union_all

# A table that would exceed either limit is compacted into a single directory.
MAX_SUPERSEDED_FILES, MAX_FOLDERS = 10_000, 32


def _collect_file_names(rows: DataFrame) -> list[str]:
    file_names = (
        rows.select(FILE_NAME_COLUMN).distinct().limit(MAX_SUPERSEDED_FILES + 1)
    )
    return sorted(name for (name,) in file_names.collect())


def revise_table(
    store: TableStore,
    name: str,
    table: StoredTable,
    removal: DeletionFilter | None = None,
    additions: DataFrame | None = None,
) -> StoredTable:
    """Apply deletes and inserts to a table and return the result, ready to be published.

    A single scan of the key columns finds the files containing rows to delete. Only their remaining
    rows are rewritten, along with ``additions`` and using the table's bucketing; the original files
    are marked as superseded. If there are no changes, the same table is returned.
    """
    rows = table.read(store.spark, with_file_name=True)
    affected_files = _collect_file_names(removal.hits(rows)) if removal else []
    if not affected_files and additions is None:
        return table
    superseded = table.superseded + affected_files
    # A path may point to a single file rather than a directory.
    paths = [
        path
        for path in table.paths
        if basename(path) not in map(unquote, affected_files)
    ]
    if len(superseded) > MAX_SUPERSEDED_FILES or len(paths) >= MAX_FOLDERS or not paths:
        paths, superseded = [], []
    else:
        rows = rows.filter(is_in_files(affected_files))
    rows = (removal.rest(rows) if removal else rows).drop(FILE_NAME_COLUMN)
    rows = union_all([rows] if additions is None else [rows, additions])
    if table.buckets:
        rows = table.buckets.gather(rows)
    written_table = store.write(name, rows, buckets=table.buckets)
    return replace(
        written_table, paths=paths + written_table.paths, superseded=superseded
    )
