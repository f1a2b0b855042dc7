"""Connected components of any graph whose vertices are 64-bit ids."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize, materialize_with_metrics

# Limits the edges a task holds in memory: two million at the default batch size.
_BATCHES_PER_CHUNK = 200
_EDGES_PER_TASK = 500_000


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` from ``id`` to ``label`` using ``labels``, keeping unmatched values."""
    lookup = labels.selectExpr(f"id AS {column}", "label AS _label")
    joined = skew_join(rows, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Compose fine-to-coarse ``id`` to ``label`` mappings, joining the smallest levels first."""
    labels = levels[-1]
    for finer_labels in reversed(levels[:-1]):
        labels = relabel(finer_labels, "label", labels)
    return labels


def _label_local_components(edges: DataFrame, seed: str) -> DataFrame:
    """Label each ``id`` with the lowest-hash vertex of its component within each chunk of edges.

    This is the map-side step of the contraction: a chunk emits one row per vertex, regardless of
    its edge count. ``lot`` is the hash of ``label``.
    """

    def label_vertices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a_ids, b_ids, a_hashes, b_hashes = map(
                np.asarray, pa.Table.from_batches(chunk).columns
            )
            # Hashing a 64-bit id is one-to-one, so the hashes uniquely identify the vertices.
            hashes, first_indices, endpoints = np.unique(
                [a_hashes, b_hashes], return_index=True, return_inverse=True
            )
            ids = np.r_[a_ids, b_ids][first_indices]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(hashes))
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
            yield pa.record_batch({"id": ids, "label": ids[root], "lot": hashes[root]})

    hash_exprs = (f"xxhash64('{seed}', {side}_id) AS {side}_lot" for side in "ab")
    hashed_edges = edges.selectExpr("a_id", "b_id", *hash_exprs)
    return hashed_edges.mapInArrow(
        label_vertices, "id bigint, label bigint, lot bigint"
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``id`` in the materialized edges ``(a_id, b_id)``.

    The label is one vertex of the component. Uses randomised contraction (Bögeholz et al., 2020):
    each vertex merges into the lowest-hash vertex it is connected to in any partition. The graph
    shrinks by at least a constant factor per iteration, so even very long paths converge quickly.
    """
    levels, num_edges = [], edges.count()
    while num_edges or not levels:
        # Fuller chunks let each task contract more of the graph.
        num_tasks = max(ceil(num_edges / _EDGES_PER_TASK), 1)
        local_labels = materialize(
            _label_local_components(edges.coalesce(num_tasks), f"step {len(levels)}")
        )
        min_labels = local_labels.groupBy("id").agg(
            F.min_by("label", "lot").alias("label"),
            F.expr("min(lot) < max(lot) AS disputed"),
        )
        min_labels, label_metrics = materialize_with_metrics(
            min_labels.coalesce(num_tasks), open=F.count_if("disputed")
        )
        levels.append(labels := min_labels.drop("disputed"))
        if not label_metrics["open"]:
            break
        label_edges = local_labels.selectExpr("id AS a_id", "label AS b_id")
        contracted = relabel(
            relabel(label_edges, "a_id", labels), "b_id", labels
        ).filter("a_id <> b_id")
        edges, edge_metrics = materialize_with_metrics(
            contracted.distinct().coalesce(num_tasks), pairs=F.count("*")
        )
        num_edges = edge_metrics["pairs"]
    return compose_labels(levels)
