"""Edges partitioned once for reuse in iterative message-passing jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.sources.scratch import materialize_with_metrics

MAX_BROADCAST_EDGES = 200_000
# Salting adds a shuffle per iteration, so only salt hubs large enough to skew their partition.
EDGES_PER_SHARD = 1_000_000
EDGES_PER_PARTITION = 4_000_000

# Shard size scales with the graph to keep the hub count within this limit, bounding the broadcast.
MAX_HUBS = 100_000


def _with_shard_count(rows: DataFrame, hubs: DataFrame, end: str) -> DataFrame:
    joined = rows.join(F.broadcast(hubs.withColumnRenamed("id", end)), end, "left")
    return joined.fillna({"shards": 1})


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges (``src``, ``dst``) that can be joined on ``src`` without being shuffled.

    A hub's edges are salted across shards, and its vertex value is replicated to each shard.
    """

    rows: DataFrame
    hubs: DataFrame | None

    def _join(self, rows: DataFrame, vertices: DataFrame, end: str) -> DataFrame:
        vertices = vertices.withColumnRenamed("id", end)
        if self.hubs is None:
            return rows.join(vertices, end)
        replicated = _with_shard_count(vertices, self.hubs, end).withColumn(
            f"{end}_shard", F.expr("explode(sequence(0L, shards - 1))")
        )
        return rows.join(replicated.drop("shards"), [end, f"{end}_shard"])

    def with_source(self, vertices: DataFrame) -> DataFrame:
        """Join each edge to its source vertex, matching ``src`` to ``id``."""
        return self._join(self.rows, vertices, "src")

    def with_ends(self, src_vertices: DataFrame, dst_vertices: DataFrame) -> DataFrame:
        """Join each edge to its source and destination vertices."""
        return self._join(self.with_source(src_vertices), dst_vertices, "dst")


def _salt_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    salt = F.expr("pmod(xxhash64(src, dst), shards)")
    for end in ("src", "dst"):
        edges = (
            _with_shard_count(edges, hubs, end)
            .withColumn(f"{end}_shard", salt)
            .drop("shards")
        )
    return edges


def _find_hubs(edges: DataFrame, count: int) -> DataFrame | None:
    shard_size = max(EDGES_PER_SHARD, ceil(2 * count / MAX_HUBS))
    degrees = edges.selectExpr("explode(array(src, dst)) AS id").groupBy("id").count()
    shard_counts = degrees.selectExpr(
        "id", f"ceil(count / {shard_size}) AS shards"
    ).filter("shards > 1")
    hubs, metrics = materialize_with_metrics(shard_counts, hubs=F.count("*"))
    return hubs if metrics["hubs"] else None


@contextmanager
def laid_out(edges: DataFrame) -> Iterator[PartitionedEdges]:
    """Yield edges for repeated joins: broadcast if small, otherwise cached until the context exits.

    The edges are materialized first so that a lost cached partition can be recomputed.
    """
    edges, metrics = materialize_with_metrics(edges, rows=F.count("*"))
    if metrics["rows"] <= MAX_BROADCAST_EDGES:
        yield PartitionedEdges(F.broadcast(edges), None)
        return

    hubs = _find_hubs(edges, metrics["rows"])
    partition_keys = ["src"]
    if hubs is not None:
        edges = _salt_edges(edges, hubs)
        partition_keys = ["src", "src_shard"]
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["rows"] // EDGES_PER_PARTITION)
    cached_edges = (
        edges.repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        # The planner can only use the cache's partitioning and size once it is populated.
        cached_edges.count()
        yield PartitionedEdges(cached_edges, hubs)
    finally:
        cached_edges.unpersist()
