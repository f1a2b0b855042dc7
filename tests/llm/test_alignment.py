"""Test token alignment against a reference that encodes full texts and compares byte offsets."""

import os
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from boutbook.llm.alignment import Aligner, align_tokens
from boutbook.llm.memo import DirectMappedCache
from boutbook.llm.queries import ALIGNED_TOKENIZER_FILES
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_words
from tests.support.frames import to_multiset, rows

FRAGMENTS = [
    *" \n\t\xa0\x85 　\x1c'.,é字🥋7",
    *[
        " ",
        " ",
        "  ",
        "'s",
        "the",
        "über",
        "ción",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "2025",
    ],
]


def get_tokenizer_paths() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNED_TOKENIZER_FILES
    ]


@cache
def both_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = get_tokenizer_paths()
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


def compute_expected_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text or "▁" in text:
        return []
    a_tokenizer, b_tokenizer = both_tokenizers()
    a_encoding = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_pieces = (
        re.sub("^<0x..>$|▁", " ", b_tokenizer.id_to_piece(token_id)).encode()
        for token_id in b_ids
    )
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (a_encoding.tokens, b_pieces)
    )
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    a_ids = a_encoding.ids
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def compute_expected_summaries(docs: list[tuple]) -> list[tuple]:
    """Return (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, digest) for each document."""
    aligned = [(doc_id, compute_expected_groups(text)) for doc_id, text in docs]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(link_counts.most_common())}
    expected = []
    for doc_id, groups in aligned:
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)] + [
            len(groups)
        ] * 2
        n_best = sum(link_counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups)
        count_sum = sum(link_counts[a[-1], b[-1]] for a, b in groups)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = serialized and sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *sizes, n_best, count_sum, digest))
    return expected


def generate_edge_case_texts(count: int) -> list[str | None]:
    rng = Random(8)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]
    return [*EDGE_CASE_TEXTS, " ", "a ▁ b", *random_texts]


def test_edge_cases_match_reference_alignment(spark):
    docs = [
        *enumerate(generate_edge_case_texts(400)),
        (None, "the end"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs.append((-1, " ".join(generate_words(Random(9), 3000))))
    aligned = align_tokens(make_corpus_df(spark, docs), *get_tokenizer_paths())
    metrics = {"links": aligned.link_scores(), "digest": aligned.groups_digest()}
    columns = ["doc_id", "n_a", "n_b", "n_groups", "links.*", "digest"]
    assert to_multiset(
        aligned.rows.withColumns(metrics).select(columns)
    ) == to_multiset(compute_expected_summaries(docs))
    text_by_id = dict(docs)
    for doc_id, groups in rows(
        aligned.rows.filter("doc_id > 7").select("doc_id", aligned.groups())
    ):
        assert [
            (group["a"], group["b"]) for group in groups
        ] == compute_expected_groups(text_by_id[doc_id])


def test_aligns_long_text_without_truncation(spark):
    aligned = align_tokens(
        make_corpus_df(spark, [(1, "the " * 400_000 + "end")]), *get_tokenizer_paths()
    )
    (repeated_group,), (last_group,) = (
        compute_expected_groups(word) for word in ("the", "end")
    )
    assert to_multiset(aligned.link_counts()) == to_multiset(
        [
            (*repeated_group[0], *repeated_group[1], 400_000),
            (*last_group[0], *last_group[1], 1),
        ]
    )


def test_cache_eviction_does_not_affect_alignment():
    aligner = Aligner(
        [Path(path).read_bytes() for path in get_tokenizer_paths()], max_values=64
    )
    for text in generate_edge_case_texts(300):
        token_ids = [ids for _, ids in aligner.tokenize(pa.array([text], pa.string()))]
        a_groups, b_groups = (
            [group.tolist() for group in np.split(ids, np.flatnonzero(ends) + 1)[:-1]]
            for ids, ends in zip(token_ids, aligner.group_ends(token_ids))
        )
        assert list(zip(a_groups, b_groups, strict=True)) == compute_expected_groups(
            text
        )


def test_cached_keys_are_not_recomputed():
    memo = DirectMappedCache([np.int64])
    computed_keys = []

    def double_with_cache(keys: list[int]) -> list[int]:
        def compute(indices: np.ndarray) -> list:
            computed_keys.extend(np.take(keys, indices))
            return [(np.arange(len(indices) + 1), 2 * np.take(keys, indices))]

        return memo.get(np.array(keys), compute)[0][1].tolist()

    assert double_with_cache([0, 5, 0]) == [0, 10, 0] and double_with_cache(
        [7, 5, 0, 7]
    ) == [14, 10, 0, 14]
    assert computed_keys == [0, 5, 7]


def test_corpus_without_tokens_has_no_links(spark):
    for docs in ([], [(1, None)]):
        aligned = align_tokens(make_corpus_df(spark, docs), *get_tokenizer_paths())
        result_df = aligned.rows.select(
            aligned.link_scores()["count_sum"], aligned.groups_digest()
        )
        assert rows(result_df) == [(0, "")] * len(docs)
