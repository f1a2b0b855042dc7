"""Tests for deduplicating repeated blocks of lines."""

from operator import mul
from random import Random

import pytest
from pyspark.sql import functions as F

from boutbook.llm.line_chunks import (
    ChunkingConfig,
    compute_line_chunks,
    remove_repeated_chunks,
    find_repeated_chunks,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_words,
)
from tests.support.frames import to_multiset, rows


def generate_lines(rng: Random, count: int) -> list[str]:
    return ["é " + " ".join(generate_words(rng, 4)) for _ in range(count)]


def generate_overlapping_docs() -> list[tuple[int, str]]:
    rng = Random(1)
    blocks = [generate_lines(rng, size) for size in (1, 2, 9, 14, 30)] + [
        ["", " ", "", ""]
    ]
    blocks += [["again"] * 25, ["tick", "tock"] * 20]
    texts = [
        sum((rng.choice([*blocks, generate_lines(rng, 3)]) for _ in range(3)), [])
        for _ in range(40)
    ]
    return list(
        enumerate(
            map("\n".join, [*texts, texts[0], generate_lines(rng, 20_000) + blocks[4]])
        )
    )


def splitmix64_finalize(value: int) -> int:
    """Apply the SplitMix64 finaliser."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def hash_line(line: bytes) -> int:
    head, *tail = (
        int.from_bytes(line[i : i + 8], "little") for i in range(0, len(line), 8)
    )
    tail_hash = sum(
        splitmix64_finalize(word ^ splitmix64_finalize(8 * position))
        for position, word in enumerate(tail, 1)
    )
    return splitmix64_finalize(head + len(line) * 0x9E3779B97F4A7C15) + tail_hash


def compute_expected_chunks(text: str, chunking: ChunkingConfig) -> list[list[str]]:
    lines = text.split("\n")
    width = chunking.rolling_lines
    radius = chunking.radius
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    hashes = [0] * (width - 1) + [
        hash_line(lines[i].encode()) for i in nonblank_indices
    ]
    factors = [splitmix64_finalize(2**32 + position) | 1 for position in range(width)]
    rolling_hashes = [
        splitmix64_finalize(sum(map(mul, hashes[i : i + width], factors)))
        for i in range(len(nonblank_indices))
    ]
    boundaries, tied_minima = [0], []
    for i in range(radius, len(nonblank_indices) - radius - 1):
        if rolling_hashes[i] == min(rolling_hashes[i - radius : i + radius + 1]):
            tied_minima = (
                [*tied_minima, i]
                if tied_minima and i - tied_minima[-1] <= radius
                else [i]
            )
            if len(tied_minima) % (2 * radius + 1) == 1:
                boundaries.append(nonblank_indices[i + 1])
    return [lines[start:end] for start, end in zip(boundaries, [*boundaries[1:], None])]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(rolling_lines=3, radius=2)]
)
def test_keeps_only_first_occurrence_of_each_chunk(spark, chunking):
    docs = generate_overlapping_docs()
    seen = set()
    expected = []
    for doc_id, text in docs:
        retained_lines = []
        for chunk in map(tuple, compute_expected_chunks(text, chunking)):
            if chunk not in seen or sum(bool(line.strip()) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        expected.append((doc_id, "\n".join(retained_lines)))
    result_df = remove_repeated_chunks(make_corpus_df(spark, docs), chunking).select(
        "doc_id", "text"
    )
    assert to_multiset(result_df) == to_multiset(expected) != to_multiset(docs)


def test_removes_interior_of_shifted_block_and_preserves_surrounding_lines(spark):
    rng = Random(2)
    block = generate_lines(rng, 60)
    unique_lines = [generate_lines(rng, 8) for _ in range(8)]
    docs = [
        (n, "\n".join(lines[:n] + block + lines[n:]))
        for n, lines in enumerate(unique_lines)
    ]
    text_by_id = dict(
        rows(
            remove_repeated_chunks(make_corpus_df(spark, docs)).select("doc_id", "text")
        )
    )
    assert text_by_id.pop(0) == docs[0][1]
    for n, text in text_by_id.items():
        assert [line for line in text.split("\n") if line not in block] == unique_lines[
            n
        ]
        assert not set(text.split("\n")) & set(block[9:-9])


@pytest.mark.parametrize("gap", ["\n\n", "\r\n \r\n\r\n"])
def test_fully_removes_duplicate_text_with_blank_lines_between_paragraphs(spark, gap):
    rng = Random(3)
    texts = [gap.join(generate_lines(rng, count)) for count in (2, 3, 20, 50)]
    texts.append(gap + gap.join(generate_lines(rng, 20)) + gap)
    result_df = remove_repeated_chunks(
        make_corpus_df(spark, enumerate(texts * 2))
    ).select("doc_id", "text")
    assert to_multiset(result_df) == to_multiset(enumerate(texts + [""] * len(texts)))


def test_removes_interior_of_shared_run_of_identical_lines(spark):
    docs = [(n, "\n".join([f"from {n}", *["same"] * 500, f"to {n}"])) for n in range(3)]
    for n, text in rows(
        remove_repeated_chunks(make_corpus_df(spark, docs)).select("doc_id", "text")
    ):
        assert (
            text.startswith(f"from {n}")
            and text.endswith(f"to {n}")
            and text.count("same") < 12
        )


def test_blank_texts_produce_no_chunks(spark):
    assert (
        rows(compute_line_chunks(make_corpus_df(spark, [(1, "\n \n\n"), (2, "")])))
        == []
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    docs_df = make_corpus_df(
        spark, [(1, "a\nb"), (2, "c\nd"), (3, "c\nd"), (4, "a\nB")]
    )
    colliding_df = compute_line_chunks(docs_df).withColumn(
        "digest", F.lit(7).cast("long")
    )
    assert rows(
        find_repeated_chunks(docs_df, colliding_df).select("doc_id", "first_doc_id")
    ) == [(3, 2)]


@pytest.mark.parametrize("drop_emptied", [False, True])
def test_preserves_edge_case_rows_and_extra_columns(spark, drop_emptied):
    unchanged_docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "a\nb"),
        (50, "a\nb"),
        (50, "a\nb"),
        (51, "c\nd"),
    ]
    docs_df = make_corpus_df(spark, [*unchanged_docs, (51, "a\nb")])
    result_df = remove_repeated_chunks(docs_df, drop_emptied=drop_emptied)
    expected = unchanged_docs if drop_emptied else [*unchanged_docs, (51, "")]
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df) == to_multiset(
        (*doc, *(f"own {name}" for name in CONFLICTING_COLUMNS)) for doc in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_chunks(make_corpus_df(spark, []))) == []
