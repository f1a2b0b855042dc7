"""Balance shards by bytes, tokens and row count simultaneously using vector bin packing.

Each group of identical texts is a vector of those three loads. Groups are processed in descending
order of weight, and each is assigned to the shard whose residual capacity has the highest dot
product with it, so a group of many short rows favours a shard with spare row capacity (Panigrahy
et al., 2011).

That heuristic is sequential, so groups are hash-partitioned into lanes of bounded size, each of
which fills its own share of every shard. Groups too heavy for a lane's share are packed first by
the same algorithm, and the lighter groups then balance the remaining capacity.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.llm.arrays import split_batches
from boutbook.llm.stages import store, store_with_totals
from boutbook.llm.words import WordBatch
from boutbook.operators.numbering import number_sorted_rows
from boutbook.operators.skew import skew_join

_LOAD_COLUMNS = ("size", "tokens", "n_rows")
# A group is light if at least this many groups of its weight fit in a lane's share of one shard.
_GRAIN = 8


def balance_loads(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of ``loads`` to a shard, given per-shard ``capacity`` on the same scale.

    Each dimension is normalized by its unassigned load; otherwise the first one to run out would
    stop affecting the score. The first dimension (bytes) takes priority: only shards with enough
    free bytes are considered, falling back to the shard with the most free bytes if none fits.
    """
    residual = capacity.copy()
    shard_ids = np.empty(len(loads), np.int32)
    order = np.argsort(-loads.sum(axis=1), kind="stable")
    remaining_loads = np.cumsum(loads[order[::-1]], axis=0)[::-1]
    demands = loads[order] / np.where(remaining_loads > 0, remaining_loads, 1) ** 2
    for group, demand in zip(order.tolist(), demands):
        load, free_bytes = loads[group], residual[:, 0]
        scores = np.where(
            free_bytes >= load[0], residual.clip(min=0) @ demand, free_bytes - load[0]
        )
        shard_ids[group] = shard = scores.argmax()
        residual[shard] -= load
    return shard_ids


def _pack_lanes(
    groups: DataFrame, n_lanes: int, totals: np.ndarray, capacity: np.ndarray
) -> DataFrame:
    """Add each group's ``shard``. Each lane distributes its load in proportion to ``capacity``."""
    shares = capacity / capacity.sum(axis=0)

    def pack_lane(key: tuple[pa.Scalar], lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group").drop_columns("lane")
        loads = np.column_stack([lane[name] for name in _LOAD_COLUMNS]) / totals
        # Permute the shards per lane so that tie-breaking does not favour any shard overall.
        order = (
            np.random.default_rng(key[0].as_py())
            .permutation(len(shares))
            .astype(np.int32)
        )
        shard_ids = order[balance_loads(loads, shares[order] * loads.sum(axis=0))]
        return lane.append_column("shard", pa.array(shard_ids))

    by_lane = groups.withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(n_lanes))
    ).groupBy("lane")
    return by_lane.applyInArrow(pack_lane, f"{groups.schema.toDDL()}, shard int")


def _pack_groups(
    groups: DataFrame, totals: np.ndarray, n_shards: int, lane_groups: int
) -> DataFrame:
    """Assign shards to the materialized ``groups``; ``totals`` holds the corpus-wide loads."""
    weight = sum(
        F.col(name) / float(total) for name, total in zip(_LOAD_COLUMNS, totals)
    )
    n_groups, total_weight, max_weight = groups.agg(
        F.count("*"), F.sum(weight), F.max(weight)
    ).first()
    n_lanes = max(ceil(n_groups / lane_groups), 1)
    capacity = np.ones((n_shards, len(_LOAD_COLUMNS)))
    if n_lanes == 1 or max_weight <= (
        threshold := total_weight / (n_lanes * n_shards * _GRAIN)
    ):
        return store(_pack_lanes(groups, n_lanes, totals, capacity))

    heavy_groups = _pack_groups(
        groups.filter(weight > threshold), totals, n_shards, lane_groups
    )
    capacity *= np.array(groups.agg(*map(F.sum, _LOAD_COLUMNS)).first()) / n_shards
    for shard, *used in heavy_groups.groupBy("shard").sum(*_LOAD_COLUMNS).collect():
        capacity[shard] -= used
    light_groups = _pack_lanes(
        groups.filter(weight <= threshold), n_lanes, totals, capacity.clip(min=1e-9)
    )
    return heavy_groups.union(store(light_groups))


def _split_oversized_groups(
    doc_stats: DataFrame, total_size: int, n_shards: int
) -> DataFrame:
    """Split oversized groups into shard-sized parts plus a remainder, and set ``group_split``."""
    sizes = doc_stats.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    # Safe to collect: fewer than ``n_shards`` groups can be larger than a shard.
    oversized = sorted(
        sizes.filter(f"rows > 1 AND size * {n_shards} > {total_size}").collect()
    )
    flagged = doc_stats.withColumn(
        "group_split", F.col("group").isin([g for g, *_ in oversized])
    )
    if not oversized:
        return flagged
    ranked = number_sorted_rows(
        flagged.filter("group_split"), ["group", "doc_id", "tokens"], "rank", 0
    )
    group_offset = sum(
        F.when(F.col("group") > group, n_rows).otherwise(0)
        for group, _, n_rows in oversized
    )
    part_idx = F.expr(f"rank * size * {n_shards} DIV {total_size}")
    parts = ranked.withColumn("rank", F.col("rank") - group_offset)
    parts = parts.withColumn("group", F.xxhash64("group", part_idx)).drop("rank")
    return flagged.filter("NOT group_split").unionByName(parts)


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [
        WordBatch(batch["text"]).counts
        for batch in split_batches([pa.record_batch({"text": texts})])
    ]
    return pa.chunked_array(counts, pa.int64()).combine_chunks()


def assign_shards(
    docs: DataFrame,
    n_shards: int = 16,
    tokens: str | None = None,
    lane_groups: int = 16_384,
) -> DataFrame:
    """Build a manifest giving each document a ``shard`` and consecutive ``slot``, both zero-based.

    Returns one row per input row, with ``doc_id``, ``size`` (UTF-8 bytes, plus 1 for a separator),
    ``tokens``, ``text_crc32``, ``group_split``, ``shard`` and ``slot``. The ``tokens`` argument
    names a token count column; if omitted, word counts are used. Slots are ordered by a hash of the
    id to randomize the order within each shard. Identical texts are co-located. If their total size
    exceeds one shard, they span as few shards as possible and have ``group_split`` set.

    Null texts are treated as empty and null token counts as 0. A single text larger than a shard
    overfills it. Rows with null ids and duplicate rows each get their own slot. Ties are broken by
    hash, so the result does not depend on the input partitioning. Other columns are ignored, and
    empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # At this lane size, at most a quarter of the groups can be heavy, so the recursion terminates.
    lane_groups = max(lane_groups, 8 * n_shards * _GRAIN)
    text = F.coalesce("text", F.lit(""))
    token_count = (
        F.greatest(tokens, F.lit(0))
        if tokens
        else F.arrow_udf(_count_words, "long")(text)
    )
    doc_stats = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        token_count.cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    doc_stats, sums = store_with_totals(
        doc_stats, size="size", tokens="tokens", n_rows="1"
    )
    totals = np.array([max(sums[name], 1) for name in _LOAD_COLUMNS], float)

    doc_stats = _split_oversized_groups(doc_stats, sums["size"], n_shards)
    load_aggs = [F.sum(name).alias(name) for name in _LOAD_COLUMNS]
    groups = store(
        doc_stats.withColumn("n_rows", F.lit(1)).groupBy("group").agg(*load_aggs)
    )
    assignments = _pack_groups(groups, totals, n_shards, lane_groups).select(
        "group", "shard"
    )

    manifest = skew_join(doc_stats, assignments, "group").drop("group")
    sort_keys = ["shard", F.xxhash64("doc_id"), "text_crc32", "size", "tokens"]
    numbered = number_sorted_rows(manifest, sort_keys, "slot", start=0)
    shard_offsets = numbered.groupBy("shard").agg(F.min("slot").alias("first"))
    return (
        numbered.join(F.broadcast(shard_offsets), "shard")
        .withColumn("slot", F.expr("slot - first"))
        .select(*numbered.columns)
    )


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` as Parquet, partitioned by shard, sorted by slot."""
    text = F.coalesce("text", F.lit(""))
    join_key = F.to_json(F.struct("doc_id", "size", "text_crc32")).alias("key")
    docs_with_stats = docs.select("doc_id", "text").withColumns(
        {"size": F.octet_length(text) + 1, "text_crc32": F.crc32(text.cast("binary"))}
    )
    texts = docs_with_stats.groupBy(join_key).agg(F.max("text").alias("text"))
    sharded_docs = (
        manifest.select(join_key, "doc_id", "shard", "slot")
        .join(texts, "key")
        .drop("key")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
