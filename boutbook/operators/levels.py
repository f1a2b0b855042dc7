"""Breadth-first search that persists each level so an interrupted run can resume.

The visited set is the union of all levels. Every level uses the same bucketing on the key, so only
new candidates are shuffled for the visited check; visited rows are never reshuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from boutbook.errors import ConvergenceError
from boutbook.sources.buckets import BucketSpec, estimate_bucket_count
from boutbook.sources.scratch import materialize
from boutbook.sources.store import TableStore, Version

# Most traversals finish in fewer levels. Beyond this depth, only a few long, narrow paths remain.
LEVELS_PER_PRUNING = 12
MAX_BROADCAST_FRONTIER = 200_000


@dataclass(frozen=True)
class TraversalProgress:
    """The current frontier (the latest level) and the row count of each level."""

    frontier: DataFrame
    level_rows: list[int]

    @property
    def next_level(self) -> int:
        return len(self.level_rows)


class EdgeTable:
    """A stored edge table that can be joined at every level without being reshuffled.

    Frontiers with a small row count are broadcast. On the first larger frontier, the edges are
    partitioned by their ``source`` column and cached, so later joins shuffle only the frontier.
    Lost cache partitions are recomputed from the stored table.
    """

    def __init__(self, edges: DataFrame, source: str):
        self.stored = edges
        self._source = source
        self._laid_out: DataFrame | None = None

    def leaving(self, frontier: DataFrame, progress: TraversalProgress) -> DataFrame:
        """Join ``frontier``, a subset of the latest level, to its outgoing edges."""
        if progress.level_rows[-1] <= MAX_BROADCAST_FRONTIER:
            return self.stored.join(F.broadcast(frontier), self._source)
        if self._laid_out is None:
            partitioned = self.stored.repartition(self._source).sortWithinPartitions(
                self._source
            )
            self._laid_out = partitioned.persist()
            # The planner can only use a cache's partitioning once the cache is materialized.
            self._laid_out.count()
        return self._laid_out.join(frontier, self._source)

    def keep(self, remaining_edges: DataFrame) -> None:
        """Replace the edges with the given subset and release the cache."""
        self.stored = materialize(remaining_edges)
        self.close()

    def close(self) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()
            self._laid_out = None


def plan_visited_buckets(key: Sequence[str], links: DataFrame) -> BucketSpec:
    """Return a bucket spec for the visited set, using the edge count as a bound on its size."""
    return BucketSpec(
        list(key), estimate_bucket_count(links.sparkSession, links.count())
    )


def _add_level(
    store: TableStore, version: Version, level: DataFrame, buckets: BucketSpec
) -> Version:
    metrics = Observation()
    written = store.write(
        "level", level.observe(metrics, F.count("*").alias("rows")), buckets=buckets
    )
    notes = {"level_rows": [*version.notes.get("level_rows", []), metrics.get["rows"]]}
    return store.publish(
        {"reached": version.extended("reached", written)}, notes, version
    )


def _read_levels_from(
    version: Version, start_level: int, buckets: BucketSpec | None = None
) -> DataFrame:
    levels = version.stored["reached"]
    return replace(levels, paths=levels.paths[start_level:], buckets=buckets).read(
        version.spark
    )


def _filter_unvisited(
    candidates: DataFrame, visited: DataFrame, buckets: BucketSpec
) -> DataFrame:
    # Avoid an anti join: Spark would push it below the bucket alignment and shuffle the visited set.
    visited_keys = visited.selectExpr(*buckets.columns, "true AS visited").hint("merge")
    joined = buckets.align(candidates).join(visited_keys, buckets.columns, "left")
    return joined.filter("visited IS NULL").drop("visited")


def expand_levels(
    store: TableStore,
    seeds: DataFrame,
    buckets: BucketSpec,
    candidates: Callable[[TraversalProgress], DataFrame],
    prune: Callable[[DataFrame], None] | None = None,
    max_level: int | None = None,
) -> DataFrame:
    """Run a breadth-first search from ``seeds`` (level 0) until a level is empty.

    ``candidates`` must return at most one row per key (the ``buckets`` columns); rows with an
    unvisited key form the next level. Levels already in the store are reused and keep their
    bucketing. ``prune`` is called periodically to drop edges to visited rows, so that a deep
    traversal does not scan the whole graph or all levels at every step. Exceeding ``max_level``
    raises ``ConvergenceError`` rather than returning a partial result.
    """
    version, first_unpruned = store.current(), 0
    if not version.exists:
        version = _add_level(store, version, buckets.gather(seeds), buckets)
    buckets = version.stored["reached"].buckets
    while (level_sizes := version.notes["level_rows"])[-1]:
        last_level = len(level_sizes) - 1
        if max_level is not None and last_level > max_level:
            raise ConvergenceError(f"there are still new rows after level {max_level}")
        if prune and last_level - first_unpruned >= LEVELS_PER_PRUNING:
            prune(_read_levels_from(version, first_unpruned))
            first_unpruned = last_level
        candidate_rows = candidates(
            TraversalProgress(_read_levels_from(version, last_level), level_sizes)
        )
        level = _filter_unvisited(
            candidate_rows, _read_levels_from(version, first_unpruned, buckets), buckets
        )
        version = _add_level(store, version, level, buckets)
    return _read_levels_from(version, 0)
