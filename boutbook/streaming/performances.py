"""Incremental updates to the athlete report from a stream of performances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.reports.records import COUNT_COLUMNS, athlete_records, with_rates
from boutbook.sources.store import TableStore, Version
from boutbook.streaming.job import IncrementalJob
from boutbook.tables import Tables


def _aggregate_records(rows: DataFrame) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in COUNT_COLUMNS)
    return with_rates(rows.groupBy("name", "id").agg(*sums))


class RunningRecords(IncrementalJob):
    """Maintain ``athlete_records`` from streaming performances and static athletes and matches."""

    source = "db_performance"
    result = "athlete_records"
    merges = {result: _aggregate_records}

    def __init__(self, store: TableStore, athlete: DataFrame, match: DataFrame):
        super().__init__(store)
        self.athlete = athlete
        self.match = match

    def changes(self, batch_df: DataFrame, version: Version) -> dict[str, DataFrame]:
        return {
            self.result: athlete_records(Tables(self.athlete, self.match, batch_df))
        }
