"""Tests for balanced shard assignment."""

from math import ceil
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boutbook.llm.sharding import assign_shards, balance_loads, write_shards
from boutbook.llm.stages import store
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, words_of
from tests.support.frames import to_multiset, rows


def generate_skewed_docs(count: int) -> list[tuple[int, str]]:
    """Generate documents with skewed lengths and either long or short words, plus duplicates."""
    rng = Random(1)
    texts = [
        f"{n} " + rng.choice(["a ", "b" * 20 + " "]) * int(rng.lognormvariate(3, 1.1))
        for n in range(count)
    ]
    return list(enumerate(texts + texts[:50] * 3))


def assert_slots_are_contiguous(manifest: pd.DataFrame) -> None:
    for _, shard in manifest.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_assigns_groups_by_residual_capacity():
    capacity = np.array([[9.0, 8, 1], [9, 1, 8], [0.5, 99, 99]])
    assert balance_loads(
        np.array([[1.0, 0, 3], [1, 3, 0], [20, 0, 0]]), capacity
    ).tolist() == [1, 1, 0]
    assert balance_loads(np.array([[1.0, 0, 3], [1, 3, 0]]), capacity).tolist() == [
        1,
        0,
    ]


def test_balance_loads_matches_naive_greedy_assignment():
    rng = Random(2)
    loads = [[rng.paretovariate(2) for _ in range(3)] for _ in range(300)]
    capacity = [
        [sum(dimension) * share for dimension in zip(*loads)]
        for share in (0.1, 0.2, 0.3, 0.4)
    ]
    assignments = balance_loads(np.array(loads), np.array(capacity))
    pending = sorted(loads, key=sum)
    while pending:
        pending_totals, load = [
            sum(dimension) for dimension in zip(*pending)
        ], pending.pop()
        scores = [
            (
                sum(
                    max(free, 0) * demand / total**2
                    for free, demand, total in zip(shard, load, pending_totals)
                )
                if shard[0] >= load[0]
                else shard[0] - load[0]
            )
            for shard in capacity
        ]
        assert assignments[loads.index(load)] == (
            best_shard := scores.index(max(scores))
        )
        capacity[best_shard] = [
            free - demand for free, demand in zip(capacity[best_shard], load)
        ]


@pytest.mark.parametrize("lane_groups", [1, 100_000])
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark, lane_groups):
    docs = generate_skewed_docs(4000)
    manifest = assign_shards(
        make_corpus_df(spark, docs), 4, lane_groups=lane_groups
    ).toPandas()
    loads = (
        manifest.assign(n_rows=1).groupby("shard")[["size", "tokens", "n_rows"]].sum()
    )
    assert list(loads.index) == [0, 1, 2, 3]
    assert (loads.max() / loads.mean() <= [1.005, 1.04, 1.04]).all()
    assert manifest.groupby("text_crc32").shard.nunique().max() == 1
    assert sorted(manifest.doc_id) == [doc_id for doc_id, _ in docs]
    assert_slots_are_contiguous(manifest)


def test_oversized_duplicate_group_spans_fewest_shards_regardless_of_partitioning(
    spark,
):
    docs = generate_skewed_docs(600) + [(-n, "hot " * 100) for n in range(1, 400)]
    manifest_df, repartitioned_df = (
        assign_shards(make_corpus_df(spark, docs, n_partitions), 8)
        for n_partitions in (1, 5)
    )
    sizes = manifest_df.toPandas().groupby("shard")["size"].sum()
    assert sizes.max() <= 1.01 * sizes.mean()
    assert to_multiset(manifest_df) == to_multiset(repartitioned_df)
    split_group = manifest_df.where("group_split").toPandas()
    assert sorted(split_group.doc_id) == list(range(-399, 0))
    assert (
        split_group.shard.nunique()
        == ceil(split_group["size"].sum() / sizes.mean())
        < 8
    )


def test_edge_case_rows_are_written_to_their_assigned_slots(spark, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (9, "b"),
        (9, "b"),
        (9, "c"),
        (10, "long " * 99_999),
    ]
    manifest_df = store(assign_shards(make_corpus_df(spark, docs), 3))
    assert to_multiset(manifest_df.select("doc_id", "size", "tokens")) == to_multiset(
        (doc_id, len((text or "").encode()) + 1, len(words_of(text)))
        for doc_id, text in docs
    )
    assert_slots_are_contiguous(manifest_df.toPandas())
    write_shards(make_corpus_df(spark, docs), manifest_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assignment_cols = ["doc_id", "shard", "slot"]
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(docs)
    assert to_multiset(written_df.select(*assignment_cols)) == to_multiset(
        manifest_df.select(*assignment_cols)
    )


def test_uses_precomputed_token_counts(spark):
    docs_df = make_corpus_df(spark, [(1, "a"), (2, "b")]).withColumn(
        "counted", F.expr("nullif(doc_id, 1) * 7")
    )
    assert to_multiset(
        assign_shards(docs_df, 2, "counted").select("doc_id", "tokens")
    ) == to_multiset([(1, 0), (2, 14)])


def test_empty_input_returns_no_rows(spark):
    assert rows(assign_shards(make_corpus_df(spark, []))) == []
