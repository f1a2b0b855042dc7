"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from boutbook.llm import near_duplicates
from boutbook.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    compute_sketches,
)
from boutbook.llm.stages import store
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_words, words_of
from tests.support.frames import to_multiset, configured, rows


def compute_expected_clusters(docs: list[tuple], width: int) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        } - {()}

    shingle_sets = [build_shingles(words_of(text, lower=True)) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    valid_rows = (
        row
        for row, (doc_id, _) in enumerate(docs)
        if doc_id is not None and shingle_sets[row]
    )
    for a, b in combinations(valid_rows, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for row in (merged := groups[a] | groups[b]):
                groups[row] = merged
    min_ids = [min(docs[row][0] for row in group) for group in groups]
    return [
        (doc[0], len(s), min_id, doc[0] == min_id)
        for doc, s, min_id in zip(docs, shingle_sets, min_ids)
    ]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edit_positions = rng.sample(range(len(words)), num_edits)
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def generate_edge_case_docs(width: int) -> list[tuple]:
    rng = Random(width)
    base_words = generate_words(rng, 40 * width)
    chain_words = generate_words(rng, 900, 10**9)
    long_text = generate_words(rng, 50_000)
    # Many variants on both sides of the threshold, and a transitive chain whose ends are disjoint.
    texts = [
        replace_random_words(rng, base_words, rng.randrange(1, 7)) for _ in range(120)
    ]
    texts += [chain_words[i : i + 200] for i in range(0, 700, 20)]
    # Pairs with Jaccard similarity of exactly 0.8 and just below, at sizes around the sketch size.
    for scale in (1, 2, 12, 13, 16, 17, 100):
        for extra in (0, 1):
            words = generate_words(rng, 5 * scale + width - 1 + extra, 10**9)
            texts += [words, words[: 4 * scale + width - 1]]
    texts += [generate_words(rng, rng.randrange(12), 3) for _ in range(80)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        long_text[:20_000],
        *[texts[0]] * 30,
    ]
    texts = [
        *map(" ".join, texts),
        "\n".join(base_words).upper(),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "éa ÉA σς",
    ]
    rng.shuffle(texts)
    docs = [(7 * i - 100, text) for i, text in enumerate(texts)]
    return [*docs, *docs[:5], (None, "one"), (None, None), (docs[0][0], "another text")]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, width):
    if width == 5:
        # Shrink the limits so this small corpus is processed like one with long posting lists.
        monkeypatch.setattr(near_duplicates, "_TILE", 8)
        monkeypatch.setattr(near_duplicates, "_BLOCK", 16)
    docs = generate_edge_case_docs(width)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result_df = find_near_duplicate_groups(
            make_corpus_df(spark, docs), SimilarityConfig(shingle_words=width)
        )
    assert to_multiset(result_df.drop("text_hash")) == to_multiset(
        compute_expected_clusters(docs, width)
    )


def test_blocking_covers_each_cross_group_pair_once_with_bounded_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 32)
    postings_df = spark.range(500).selectExpr("0L AS value", "id AS node", "id AS tile")
    labels_df = spark.range(500).selectExpr("id", "IF(id < 300, 0L, 300L) AS label")
    assignments_df = near_duplicates._block_across_groups(postings_df, labels_df)
    blocks = defaultdict(lambda: ([], []))
    for block, is_probe, node in rows(
        assignments_df.selectExpr("explode(seats)", "searching", "node")
    ):
        blocks[block][is_probe].append(node)
    candidate_pairs = [
        pair for sides in blocks.values() for pair in product(*sides) if pair[0] < 300
    ]
    assert to_multiset(candidate_pairs) == to_multiset(
        product(range(300), range(300, 500))
    )
    assert max(len(side) for sides in blocks.values() for side in sides) <= 64


def test_hot_tile_is_replicated_per_batch_not_per_probe(spark):
    candidate_exprs = ["7L AS tile", "id AS node", "sequence(0L, 99L) AS partners"]
    batches_df = near_duplicates._batch_candidate_pairs(
        spark.range(1000, 2000).selectExpr(*candidate_exprs)
    )
    sizes = rows(
        batches_df.groupBy("turn", "visiting").count().select("visiting", "count")
    )
    probe_counts = [count for is_probe, count in sizes if is_probe]
    assert [count for is_probe, count in sizes if not is_probe] == [100] * 8
    assert sum(probe_counts) == 1000 and max(probe_counts) < 200


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)
    passes = []
    for _ in range(500):
        hashes = rng.integers(-(2**63), 2**63, 1500)
        sketch, similar, dissimilar = (
            np.sort(hashes[i : i + 900])[:64] for i in (0, 100, 600)
        )
        passes.append(config.estimate_passes(sketch, [similar, dissimilar]))
    assert np.sum(passes, axis=0).tolist() == [500, 0]


def test_low_similarity_texts_rarely_share_a_posting_list(spark):
    # Any two of these texts share about a tenth of their shingles, and none has a unique shingle.
    rng = Random(3)
    config = SimilarityConfig(shingle_words=2)
    docs = [(n, " ".join(generate_words(rng, 300, 55))) for n in range(4000)]
    sketches_df = store(
        compute_sketches(make_corpus_df(spark, docs), config).selectExpr(
            "*", "doc_id AS node"
        )
    )
    posting_counts_df = (
        near_duplicates._build_postings(sketches_df, config).groupBy("value").count()
    )
    num_pairs = sum(size * (size - 1) // 2 for _, size in rows(posting_counts_df))
    assert num_pairs < 0.06 * len(docs) ** 2 / 2


def test_pairs_at_threshold_share_required_number_of_bands(spark):
    config = SimilarityConfig()
    rng = np.random.default_rng(2)
    sizes = (4, 8, 40, 52, 64, 72, 800)
    min_bands_df = spark.range(1).selectExpr(
        *(config.streaks_sql(str(size)) for size in sizes)
    )
    for size, min_bands in zip(sizes, min_bands_df.first()):
        for hashes in rng.integers(-(2**63), 2**63, (200, size * 5 // 4)):
            sketches = [np.sort(hashes[:size])[:64], np.sort(hashes)[:64]]
            left_bands, right_bands = near_duplicates._hash_sketch_bands(
                sketches, config.streak
            ).to_pylist()
            assert len(set(left_bands) & set(right_bands)) >= min_bands >= 1


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(percent=10)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(make_corpus_df(spark, []))) == []
