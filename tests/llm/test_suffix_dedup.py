"""Tests for byte-level deduplication against a brute-force sliding-window reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boutbook.llm import suffix_dedup
from boutbook.llm.bucket_refinement import bucket_pointers
from boutbook.llm.suffix_dedup import WindowConfig, remove_repeated_bytes
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_words
from tests.support.frames import to_multiset, configured, executed_plans, rows


def compute_expected_byte_dedup(
    docs: list[tuple], window_size: int = 100
) -> list[tuple]:
    """Return (doc_id, size, removed size, spans, remaining bytes) rows. Assumes unique IDs."""
    seen, expected = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data, spans = (text or "").encode(), []
        for pos in range(len(data) - window_size + 1):
            if data[pos : pos + window_size] in seen:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + window_size))
            seen.add(data[pos : pos + window_size])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        deduped = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        expected.append(
            (doc_id, len(data), len(data) - len(deduped), tuple(spans), deduped)
        )
    return expected


def run_byte_dedup(
    spark, docs: list[tuple], config: WindowConfig = WindowConfig()
) -> list[tuple]:
    return [
        (*counts, tuple(tuple(span.values()) for span in spans), deduped)
        for *counts, spans, deduped in rows(
            remove_repeated_bytes(make_corpus_df(spark, docs), config)
        )
    ]


def generate_random_string(
    rng: Random, length: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return "".join(rng.choices(alphabet, k=length))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0" * 7, b"\0", b"\xff"]), max_size=20), max_size=5
    ),
    st.integers(1, 45),
    st.sampled_from([0, 60_000, 70_000]),
)
def test_bucket_pointers_order_suffixes_by_prefix(chunk_lists, depth, padding):
    strings = [b"".join(chunks) for chunks in chunk_lists]
    data = b"".join(strings)
    suffix_lengths = [length for s in strings for length in range(len(s), 0, -1)]
    padded = np.frombuffer(data + bytes(padding), np.uint8), np.pad(
        suffix_lengths, (0, padding)
    )
    pointers = bucket_pointers(*padded, depth)
    pairs = {
        (data[pos : pos + depth], pointers[pos])
        for pos in range(len(data))
        if suffix_lengths[pos] >= depth
    }
    sorted_pairs = sorted(pairs)
    assert all(
        a < b and p < q for (a, p), (b, q) in zip(sorted_pairs, sorted_pairs[1:])
    )


def test_removes_only_full_window_matches_at_any_offset(spark):
    rng, docs = Random(1), []
    for size in (99, 100):
        for offset in range(0, 140, 3):
            passage = generate_random_string(rng, size)
            docs += [
                (len(docs), f"{passage}!"),
                (len(docs) + 1, generate_random_string(rng, offset) + passage),
            ]
    actual = run_byte_dedup(spark, docs)
    assert to_multiset(actual) == to_multiset(compute_expected_byte_dedup(docs))
    assert sum(n_removed for _, _, n_removed, *_ in actual) == 100 * len(docs) // 4


@pytest.mark.parametrize(
    "windows",
    [WindowConfig(), WindowConfig(crowd=3), WindowConfig(11, 20), WindowConfig(1)],
)
def test_edge_cases_overlaps_and_frequent_passages_match_brute_force(spark, windows):
    rng = Random(2)
    long_text = " ".join(generate_words(rng, 40_000))
    common = generate_random_string(rng, 300, "aé🥋 z")
    texts = [generate_random_string(rng, size, "ab") for size in range(0, 400, 13)]
    texts += [
        generate_random_string(rng, 9)
        + common[rng.randrange(60) :]
        + generate_random_string(rng, 9)
        for _ in range(60)
    ]
    texts += [
        generate_random_string(rng, 80) + common[:20] + generate_random_string(rng, 80)
        for _ in range(30)
    ]
    texts += [
        "q" * 100,
        "r" * 101,
        "s" * 5000,
        "tu" * 51,
        generate_random_string(rng, 37) * 4,
        *[common] * 40,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[-150:] + long_text[:150],
        long_text[777:999],
    ]
    rng.shuffle(texts)
    docs = [(3 * i - 50, text) for i, text in enumerate(texts)]
    docs += [(-(2**63), common[:99]), (2**63 - 1, common)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert to_multiset(run_byte_dedup(spark, docs, windows)) == to_multiset(
            compute_expected_byte_dedup(docs, windows.length)
        )


def test_matches_respect_document_boundaries_and_use_original_text(spark):
    text_a, text_b, text_c = (
        generate_random_string(Random(seed), 100) for seed in range(3)
    )
    docs = [
        (1, text_a[:60]),
        (2, text_a[60:]),
        (3, text_a),
        (4, text_b),
        (5, text_c[:50] + text_b + text_c[50:]),
    ]
    actual = sorted(run_byte_dedup(spark, [*docs, (6, text_c), (7, text_a + text_b)]))
    assert [spans for *_, spans, _ in actual] == [
        (),
        (),
        (),
        (),
        ((50, 150),),
        (),
        ((0, 200),),
    ]
    assert actual[4][-1] == actual[5][-1] == text_c.encode()


@pytest.mark.parametrize("crowd", [2, 1024])
def test_duplicate_rows_count_as_one_document_and_null_ids_pass_through(spark, crowd):
    text = generate_random_string(Random(4), 120)
    unchanged = (120, 0, (), text.encode())
    fully_removed = (120, 120, ((0, 120),), b"")
    actual = run_byte_dedup(
        spark, [(None, text), (1, text), (2, text)] * 2, WindowConfig(crowd=crowd)
    )
    assert to_multiset(actual) == to_multiset(
        [(None, *unchanged), (1, *unchanged), (2, *fully_removed)] * 2
    )


def test_counts_anchors_across_batches_and_shards_without_explode(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_ANCHORS_AT_ONCE", 40)
    rng = Random(5)
    passages = [generate_random_string(rng, 150) for _ in range(20)]
    texts = [generate_random_string(rng, 90) + rng.choice(passages) for _ in range(60)]
    texts += [
        (generate_random_string(rng, period) * 101)[: 100 + period]
        for period in range(2, 80)
    ]
    docs = list(enumerate(texts))
    with executed_plans(spark) as plans:
        assert to_multiset(run_byte_dedup(spark, docs)) == to_multiset(
            compute_expected_byte_dedup(docs)
        )
    assert plans and not any(") Generate" in plan for plan in plans)


def test_sorts_suffixes_of_duplicate_segments_once(spark, monkeypatch):
    def bucket_pointers_with_size_limit(data, suffix_lengths, depth):
        if len(data) > 5000:
            raise ValueError("copies are being sorted")
        return bucket_pointers(data, suffix_lengths, depth)

    monkeypatch.setattr(
        suffix_dedup, "bucket_pointers", bucket_pointers_with_size_limit
    )
    text = generate_random_string(Random(6), 400)
    docs = list(enumerate([text, text[:200] + "!" + text[200:]] * 100))
    assert to_multiset(run_byte_dedup(spark, docs)) == to_multiset(
        compute_expected_byte_dedup(docs)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_byte_dedup(spark, []) == []


def test_rejects_config_exceeding_per_task_sort_limit():
    with pytest.raises(ValueError, match="smaller crowd"):
        WindowConfig(length=5000)
