"""Test benchmark overlap detection against a brute-force n-gram search, using synthetic items."""

from functools import partial
from random import Random

import pytest

from boutbook.llm.decontamination import ContainmentConfig, compute_benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.frames import to_multiset, make_df, rows

split_normalized_words = partial(
    words_of, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True
)


def make_items_df(spark, items: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def compute_expected_contamination(
    docs: list[tuple], items: list[tuple], window: int | None
) -> list[tuple]:
    ngram_index, expected = {}, []
    for item_id, text in items:
        words = split_normalized_words(text)
        width = min(len(words), window or len(words))
        for start in range(len(words) - width + 1) if words else []:
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(matched_ids)),
                bool(hit_positions),
            )
        )
    return expected


@pytest.mark.parametrize("window", [10, None])
def test_overlap_matches_brute_force_search(spark, window):
    rng = Random(1)
    item_words = generate_words(rng, 30)
    items = [(n, " ".join(generate_words(rng, n, 2))) for n in (6, 9, 10, 11, 14, 25)]
    items += [
        (100, " ".join(item_words)),
        (2, ", ".join(item_words[5:17])),
        (2, "ÉA éa"),
        (None, "One"),
    ]
    items += [(3, None), (4, "?!"), (5, "a b c"), (5, "a b c")]
    texts = [" ".join(generate_words(rng, n, 2)) for n in range(60)] + [
        *EDGE_CASE_TEXTS,
        "c a",
        "b",
        "c A-B_C",
    ]
    texts += [
        " ".join(item_words[:9]),
        "--\n".join(item_words[20:]).upper(),
        " ".join(item_words * 2),
    ]
    texts += [
        " ".join(generate_words(rng, 50_000) + item_words),
        " ".join(reversed(item_words)),
    ]
    docs = [
        *enumerate(texts),
        (None, "a b c"),
        (None, "a b"),
        (1, "a b c"),
        (59, texts[59]),
    ]
    result_df = compute_benchmark_overlap(
        make_corpus_df(spark, docs),
        make_items_df(spark, items),
        ContainmentConfig(window),
    )
    actual = rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert to_multiset(
        (*row[:3], tuple(row[3]), row[4]) for row in actual
    ) == to_multiset(compute_expected_contamination(docs, items, window))


def test_shared_template_reports_all_matching_items(spark):
    # Joining every occurrence to every item would produce over a billion rows.
    template = " ".join(f"t{n}" for n in range(109))
    items_df = make_items_df(spark, [(n, f"{template} q{n}") for n in range(1500)])
    docs_df = make_corpus_df(
        spark, [(n, f"{template} " * 5 + f"q{n}") for n in range(1500)]
    )
    result_df = (
        compute_benchmark_overlap(docs_df, items_df)
        .groupBy("n_hit", "item_ids")
        .count()
    )
    assert rows(result_df) == [(5 * 109 + 1, list(range(1500)), 1500)]


def test_lower_containment_threshold_matches_item_with_one_changed_word(spark):
    item_words = generate_words(Random(2), 23)
    one_edit, two_edits = (
        ["new" if i in positions else word for i, word in enumerate(item_words)]
        for positions in ({9}, {5, 15})
    )
    docs_df = make_corpus_df(
        spark, [(1, " ".join(["x", *one_edit, "y"])), (2, " ".join(two_edits))]
    )
    config = ContainmentConfig(window_words=None, percent=80)
    result_df = compute_benchmark_overlap(
        docs_df, make_items_df(spark, [(8, " ".join(item_words))]), config
    )
    assert sorted(rows(result_df.select("doc_id", "spans", "item_ids"))) == [
        (1, [{"start": 1, "end": 24}], [8]),
        (2, [], []),
    ]


def test_empty_tables(spark):
    assert (
        rows(
            compute_benchmark_overlap(
                make_corpus_df(spark, []), make_items_df(spark, [(1, "a")])
            )
        )
        == []
    )
    result_df = compute_benchmark_overlap(
        make_corpus_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert rows(result_df.drop("text_hash")) == [(1, 2, 0, [], [], False)]
