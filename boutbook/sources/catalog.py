"""The input tables of a data directory, each stored as ``<name>.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.schemas import INPUT_SCHEMAS
from boutbook.sources.snapshots import SnapshotArchive
from boutbook.sources.store import (
    StoredTable,
    TableStore,
    Version,
    create_scratch_store,
)
from boutbook.tables import TABLE_NAMES, Tables


def get_input_table(data_dir: str, name: str) -> StoredTable:
    return StoredTable([f"{data_dir}/{name}.parquet"], INPUT_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_input_table(data_dir, name).read(spark)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of bounded size."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file source accepts a single file only when it is named by a glob, hence the braces.
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def read_live_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(*(read_table(spark, data_dir, f"db_{name}") for name in TABLE_NAMES))


def register_live_tables(store: TableStore, data_dir: str) -> Version:
    """Publish the live tables of ``data_dir`` to a store. Files are never copied or modified."""
    return store.publish(
        {name: get_input_table(data_dir, f"db_{name}") for name in TABLE_NAMES}
    )


def create_trial_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a scratch store initialized with the live tables of ``data_dir``."""
    store = create_scratch_store(spark, "live")
    register_live_tables(store, data_dir)
    return store


def read_snapshot_archive(spark: SparkSession, data_dir: str) -> SnapshotArchive:
    tables = (read_table(spark, data_dir, f"snap_{name}") for name in TABLE_NAMES)
    return SnapshotArchive(Tables(*tables))
