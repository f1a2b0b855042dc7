"""Write tables to fixed paths, for tools that do not support table stores and version markers.

Output is staged next to its destination and committed only once all writes have completed::

    <folder>/athlete.csv/part-*.csv          the current output
    <folder>/_earlier/<run>/athlete.csv      a full backup of the output that run replaced

Spark, Arrow and Hive ignore directories whose names start with an underscore.
"""

import json
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from boutbook.concurrency import run_concurrently
from boutbook.sources.filesystem import FileSystem

Writer = Callable[[str], None]


def finalize_commit(spark: SparkSession, folder: str) -> list[str]:
    """Move the pending tables of the last fully staged run into place and return their names.

    This also recovers from an interrupted commit without recomputing any data.
    """
    fs = FileSystem(spark, folder)
    manifests = [
        name for name in fs.children(f"{folder}/_incoming") if name.endswith(".json")
    ]
    if not manifests:
        return []
    run_id = manifests[-1].removesuffix(".json")
    manifest_json = fs.read_text(f"{folder}/_incoming/{manifests[-1]}")
    staging_paths = {
        name: f"{folder}/_incoming/{run_id}-{name}"
        for name in json.loads(manifest_json)
    }
    pending_tables = [name for name, path in staging_paths.items() if fs.exists(path)]
    for name in pending_tables:
        if fs.exists(f"{folder}/{name}"):
            fs.move(f"{folder}/{name}", f"{folder}/_earlier/{run_id}/{name}")
    for name in pending_tables:
        fs.move(staging_paths[name], f"{folder}/{name}")
    return pending_tables


def write_and_commit(
    spark: SparkSession, folder: str, writers: Mapping[str, Writer]
) -> None:
    """Run each writer against a staging path, then commit its output to ``<folder>/<name>``.

    A failed write leaves all destinations unchanged. All old tables are moved out before any new
    one is moved in, so readers may briefly find a table missing but never see mixed versions.
    """
    staging_prefix = (
        f"{folder}/_incoming/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
    )
    run_concurrently(
        spark,
        {
            name: partial(write, f"{staging_prefix}-{name}")
            for name, write in writers.items()
        },
    )
    FileSystem(spark, folder).create_text(
        f"{staging_prefix}.json", json.dumps(list(writers))
    )
    finalize_commit(spark, folder)
