"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutbook.sources.scratch import checkpoint

# The lower 33 bits of this id hold the zero-based row index within the partition.
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def number_checkpointed_rows(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Number the rows of a checkpoint, or a filter or projection of one, in their existing order.

    Each partition is offset by the total size of the preceding partitions. Only the partition
    sizes are collected to the driver.
    """
    is_multi_partition = df.rdd.getNumPartitions() > 1
    sizes = (
        dict(df.groupBy(F.spark_partition_id()).count().collect())
        if is_multi_partition
        else {}
    )
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = F.from_json(
        F.lit(str(list(accumulate(preceding_sizes, initial=start)))), "array<bigint>"
    )
    return df.withColumn(
        output_col, F.get(offsets, F.spark_partition_id()) + F.expr(ROW_IN_PARTITION)
    )


def number_rows(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Number rows in their current order. Checkpointing keeps numbers stable across task retries."""
    return number_checkpointed_rows(checkpoint(df), output_col, start)


def number_sorted_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows in the given order using a distributed sort."""
    return number_rows(df.orderBy(*order_by), output_col, start)


def select_top_n(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first ``n`` rows in sort order. Unlike ``limit``, this avoids a single partition."""
    if n <= 0:
        return df.limit(0)
    return (
        number_sorted_rows(df, order_by, "_place")
        .filter(f"_place <= {n:d}")
        .drop("_place")
    )
