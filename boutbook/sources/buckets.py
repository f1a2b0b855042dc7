"""Parquet directories that are hash-bucketed by key so they can be joined without a shuffle.

Spark reads bucketing metadata only from its catalog. Each directory is therefore registered as an
external table just long enough to write it or to plan a scan. Dropping an external table does not
delete its files.
"""

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.sources.filesystem import FileSystem

MAX_BUCKETS = 1 << 16
# Each bucket is processed by one task. Smaller buckets are used only to keep all cores busy.
MIN_BUCKET_ROWS = 50_000
MAX_BUCKET_ROWS = 8_000_000


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_path_glob(paths: Sequence[str]) -> str:
    """Build a glob matching the given paths, which must share a parent directory."""
    (parent,), names = set(map(posixpath.dirname, paths)), map(
        posixpath.basename, paths
    )
    return f"{parent}/{{{','.join(names)}}}" if len(paths) > 1 else paths[0]


def estimate_bucket_count(spark: SparkSession, rows: int) -> int:
    """Estimate a suitable bucket count for a narrow table with the given number of rows."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_BUCKET_ROWS)
    return min(max(2, parallelism, ceil(rows / MAX_BUCKET_ROWS)), MAX_BUCKETS)


def estimate_bucket_count_unless_skewed(
    spark: SparkSession, rows: int, max_key_rows: int
) -> int | None:
    """Return ``estimate_bucket_count``, or None if a hot key's bucket would bottleneck every join.

    Adaptive execution can split a skewed shuffle partition, but not a bucket.
    """
    is_skewed = max_key_rows > max(MAX_BUCKET_ROWS, 2 * rows / MAX_BUCKETS)
    return None if is_skewed else estimate_bucket_count(spark, rows)


def measure_key_skew(rows: DataFrame, key: str) -> tuple[int, int]:
    """Return the total row count and a close upper bound on the row count of any single key."""
    bucket_sizes = rows.groupBy(BucketSpec([key], MAX_BUCKETS).number()).count()
    total_rows, max_rows = bucket_sizes.agg(F.sum("count"), F.max("count")).first()
    return total_rows or 0, max_rows or 0


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``columns``, with each file sorted by them."""

    columns: list[str]
    count: int

    def clause(self) -> str:
        columns = ", ".join(self.columns)
        return f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self.count:d} BUCKETS"

    def number(self) -> Column:
        """Return an expression for each row's bucket id."""
        return F.pmod(F.hash(*self.columns), F.lit(self.count))

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to match the buckets, so a join doesn't shuffle the bucketed side."""
        return rows.repartition(self.count, *self.columns)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to write one file per bucket, splitting skewed buckets across tasks."""
        return rows.hint("rebalance", self.count, *self.columns)

    @contextmanager
    def _entered(self, spark: SparkSession, path: str, schema: str) -> Iterator[str]:
        table_name = f"boutbook_{uuid4().hex}"
        location = sql_string(FileSystem(spark, path).uri(path))
        table_ddl = f"({schema}) USING parquet {self.clause()}"
        spark.sql(f"CREATE TABLE {table_name} {table_ddl} LOCATION {location}")
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def write(self, rows: DataFrame, path: str, schema: str) -> None:
        FileSystem(rows.sparkSession, path).create_folder(path)
        with self._entered(rows.sparkSession, path, schema) as table_name:
            rows.write.insertInto(table_name)

    def read(self, spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
        """Read sibling directories in a single scan, since a union would lose the bucketing."""
        with self._entered(spark, build_path_glob(paths), schema) as table_name:
            return spark.table(table_name)


def is_in_buckets(file_name_column: str, bucket_ids: Iterable[int]) -> Column:
    """Build a predicate for files in the given buckets, so scans skip others without opening them."""
    ids_sql = ", ".join(f"{bucket_id:d}" for bucket_id in bucket_ids) or "NULL"
    return F.expr(
        rf"int(regexp_extract({file_name_column}, r'_(\d+)\.[^_]*$')) IN ({ids_sql})"
    )
