"""Shared streaming infrastructure: triggers and exactly-once micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boutbook.concurrency import run_concurrently
from boutbook.schemas import INPUT_SCHEMAS
from boutbook.sources.store import StoredTable, TableStore, Version


def start_stream(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query triggered every ``interval``, or with ``availableNow`` if none is given."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_path).start()


class IncrementalJob(ABC):
    """Base class for streaming jobs that merge each micro-batch into a stored table.

    Rewriting a large table for every batch would cost more than processing the batch, so each
    batch is written as a new part and parts are merged on read. Parts that cover the same number
    of batches are compacted, which keeps the part count logarithmic. The batch ID is committed
    with the parts, so replaying a batch after a restart is a no-op.

    No watermark is needed: arbitrarily late rows are still merged into the stored tables.
    """

    # Names of the streaming input table and the main output table.
    source: ClassVar[str]
    result: ClassVar[str]
    # Per-table functions that merge rows from multiple batches. They must be order-independent.
    merges: ClassVar[Mapping[str, Callable[[DataFrame], DataFrame]]]
    # Append-only tables, partitioned by ``day``.
    ledgers: ClassVar[tuple[str, ...]] = ()

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def changes(self, batch_df: DataFrame, version: Version) -> dict[str, DataFrame]:
        """Return the batch's updates for each table, already merged within the batch."""

    def _merged(self, name: str, rows: DataFrame) -> DataFrame:
        return rows if name in self.ledgers else self.merges[name](rows)

    def _write(self, name: str, rows: DataFrame) -> StoredTable:
        if name in self.ledgers:
            return self.store.write(name, rows.hint("rebalance", "day"), ["day"])
        return self.store.write(name, rows)

    def commit(
        self, version: Version, batch_id: int, changes: Mapping[str, DataFrame]
    ) -> None:
        """Atomically publish one batch's changes to all tables."""
        commit_counts = dict(version.notes.get("commits", {}))
        retained_paths = {}
        parts = {}
        for name, df in changes.items():
            commit_counts[name] = commit_counts.get(name, 0) + 1
            # There is one part for each set bit in the commit count.
            num_retained = commit_counts[name].bit_count() - 1
            paths = version.stored[name].paths if name in version.stored else []
            retained_paths[name], parts[name] = paths[:num_retained], df
            if paths[num_retained:]:
                recent_df = (
                    version.stored[name]
                    .with_paths(paths[num_retained:])
                    .read(df.sparkSession)
                )
                parts[name] = self._merged(name, df.unionByName(recent_df))
        write_tasks = {
            name: partial(self._write, name, df) for name, df in parts.items()
        }
        written = run_concurrently(self.store.spark, write_tasks)
        tables = {
            name: part.with_paths(retained_paths[name] + part.paths)
            for name, part in written.items()
        }
        self.store.amend(
            version, tables, {"batch_id": batch_id, "commits": commit_counts}
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.store.current()
        if batch_id > version.notes.get("batch_id", -1):
            self.commit(version, batch_id, self.changes(batch_df, version))

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job, checkpointing under the store root."""
        return start_stream(
            stream_df, self.on_batch, f"{self.store.root}/checkpoint", interval
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch. It is empty before the first commit."""
        version = self.store.current()
        if name not in version.stored:
            empty_df = StoredTable([], INPUT_SCHEMAS[self.source]).read(
                self.store.spark
            )
            return self.changes(empty_df, version)[name]
        df = version.read(name)
        return self._merged(name, df) if len(version.stored[name].paths) > 1 else df

    def table(self) -> DataFrame:
        """Return the result table, excluding columns and rows that only hold merge state."""
        return self.read(self.result)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result table."""
        self.start(stream_df).awaitTermination()
        return self.table()
