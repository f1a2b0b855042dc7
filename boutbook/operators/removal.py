"""Filters that select the rows to delete from a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from boutbook.operators.skew import skew_join
from boutbook.tables import union_all


@dataclass(frozen=True)
class DeletionFilter:
    """Selects rows that match any key DataFrame in ``lists`` on all of that DataFrame's columns.

    ``computed`` defines the key columns that are not stored in the table. Null keys never match.
    """

    lists: Sequence[DataFrame]
    computed: Mapping[str, Column] = field(default_factory=dict)

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return the rows to delete, once for each key DataFrame they match."""
        keyed_rows = rows.withColumns(dict(self.computed))
        matched = (
            skew_join(keyed_rows, keys, keys.columns, "left_semi")
            for keys in self.lists
        )
        return union_all(matched).drop(*self.computed)

    def rest(self, rows: DataFrame) -> DataFrame:
        keyed_rows = rows.withColumns(dict(self.computed))
        for keys in self.lists:
            keyed_rows = skew_join(keyed_rows, keys, keys.columns, "left_anti")
        return keyed_rows.drop(*self.computed)
