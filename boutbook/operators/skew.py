"""Joins and group counts that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side is broadcast.

    Spark estimates each side's size from its compressed files and ignores rows generated from
    them. Millions of ids can be estimated at a few megabytes yet take hundreds once broadcast.
    """
    return df.hint("merge")


def skew_join(
    rows: DataFrame,
    right: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join in a form that lets adaptive query execution split the hot keys of ``rows``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregation on the same key, before or
    after the join, therefore pins a hot key to one task. Joining on a one-to-one transform of the
    first key (an integer or a string) forces separate shuffles for the join. A side that Spark
    estimates to be small is still broadcast, unless ``right`` is wrapped in ``hint_shuffle_join``.

    The result has the columns of ``rows`` followed by the non-key columns of ``right``.
    """
    first_key, *other_keys = [join_keys] if isinstance(join_keys, str) else join_keys
    key_template = "binary({})" if dict(right.dtypes)[first_key] == "string" else "~{}"
    aliases = {key: f"_joined_{key}" for key in (first_key, *other_keys)}
    conditions = [
        f"{key_template.format(first_key)} = {key_template.format(aliases[first_key])}"
    ]
    conditions += [f"{key} = {aliases[key]}" for key in other_keys]
    for key, alias in aliases.items():
        right = right.withColumnRenamed(key, alias)
    return rows.join(right, F.expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def with_group_size(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a column with the number of rows that share each row's non-null key.

    A window would move each group to a single task; this aggregation only combines partial counts.
    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    return skew_join(rows, rows.groupBy(key).agg(F.count("*").alias(output_col)), key)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Ensure a scan of few files has at least one partition per core before costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
