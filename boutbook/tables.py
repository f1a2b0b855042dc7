"""The three related tables that most jobs read or write."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Tables(NamedTuple):
    """Athletes, matches and performances. A performance is one athlete's side of one match."""

    athlete: DataFrame
    match: DataFrame
    performance: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


TABLE_NAMES = Tables._fields


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, adding a ``table_name`` column and renaming ``id`` to ``<table>_id``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*").withColumnRenamed(
            "id", f"{name}_id"
        )
        for name, df in tables.items()
    )
