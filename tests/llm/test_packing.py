"""Tests that sequence packing round-trips tokens and matches a sequential greedy reference."""

import os
from collections import Counter, defaultdict
from math import ceil, log1p
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boutbook.llm import arrays
from boutbook.llm.lexical_index import Bm25, Postings, ShardIndex
from boutbook.llm.packing import RetrievalConfig, pack_documents
from boutbook.llm.queries import TOKENIZER_FILE
from boutbook.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_words
from tests.support.frames import to_multiset, rows

EDGE_CASE_FRAGMENTS = [
    *"aS's1 \t\n\v\0\x1c\x85\xa0Σİé.,́🥋",
    "<|endoftext|>",
    "'ll",
    "the",
    "The",
]


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoder(request) -> Encoder:
    token_encoder = Encoder(
        Path(get_tokenizer_path(request.param)).read_text(), max_ids=200
    )
    assert token_encoder.by_word == (request.param == TOKENIZER_FILE)
    return token_encoder


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_word_cache_does_not_change_token_ids(encoder, texts):
    offsets, ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def compute_expected_impacts(
    docs: list[list[int]],
) -> tuple[dict[int, float], list[dict[int, int]]]:
    """Return each term's IDF and its per-document BM25 impact, quantised in steps of 1/2048."""
    doc_freqs = Counter(t for doc in docs for t in set(doc))
    avg_length = sum(map(len, docs)) / len(docs)
    idf = {
        term: log1p((len(docs) - n + 0.5) / (n + 0.5)) for term, n in doc_freqs.items()
    }

    def compute_doc_impacts(doc: list[int]) -> dict[int, int]:
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / avg_length)
        return {
            t: ceil(2048 * idf[t] * (n / (n + length_norm)))
            for t, n in Counter(doc).items()
        }

    return idf, list(map(compute_doc_impacts, docs))


def compute_expected_packing(docs: list[list[int]], window_size: int) -> list[tuple]:
    """Pack greedily and return (document, start, length, sequence, offset) for each segment."""
    impacts = compute_expected_impacts(docs)[1]
    packed_counts = [0] * len(docs)
    segments = []

    def fill_sequence(candidates: list[int]) -> None:
        sequence_id = segments[-1][3] + 1 if segments else 0
        offset = 0
        for n in candidates:
            if length := min(len(docs[n]) - packed_counts[n], window_size - offset):
                segments.append((n, packed_counts[n], length, sequence_id, offset))
                packed_counts[n], offset = packed_counts[n] + length, offset + length

    for n, doc in enumerate(docs):
        for _ in range(len(doc) // window_size):
            fill_sequence([n])
    for seed, doc in enumerate(docs):
        if packed_counts[seed] < len(doc):
            scores = [
                sum(weights.get(term, 0) for term in set(doc)) for weights in impacts
            ]
            fill_sequence([seed, *sorted(range(len(docs)), key=lambda n: -scores[n])])
    return segments


def test_shard_computes_bm25_scores_for_selected_documents():
    rng = Random(4)
    lengths = [rng.randrange(1, 150) for _ in range(200)]
    docs = [
        [int(rng.paretovariate(0.4)) % 400 for _ in range(length)] for length in lengths
    ]
    (idf, impacts), doc_mask = compute_expected_impacts(docs), np.arange(200) % 3 == 0
    postings = Postings(
        arrays.counts_to_offsets(list(map(len, docs))), np.concatenate(docs)
    )
    bm25 = Bm25(
        np.array([idf.get(term, 0) for term in range(400)]), postings.lengths.mean()
    )
    actual = ShardIndex.of(postings, bm25).scores(
        postings.offsets, postings.terms, doc_mask
    )
    expected = [
        [sum(weights.get(t, 0) for t in set(query)) for weights in impacts[::3]]
        for query in docs
    ]
    assert np.concatenate(list(actual)).tolist() == expected


@pytest.mark.parametrize(
    "retrieval",
    [RetrievalConfig(), RetrievalConfig(shard_documents=50, turn_matches=1500)],
)
def test_matches_sequential_greedy_packing_regardless_of_shard_and_batch_size(
    spark, retrieval
):
    rng = Random(7)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    words = sorted(
        word for word in tokenizer.get_vocab() if word.isascii() and word.isalpha()
    )
    common_words = [
        words[int(50 * rng.paretovariate(0.5)) % len(words)] for _ in range(900)
    ]
    texts = [
        " ".join(rng.choices(common_words, k=int(rng.lognormvariate(2, 1.2))))
        for _ in range(200)
    ]
    texts += [texts[3]] * 30 + [""] * 5
    rng.shuffle(texts)
    packed_df = pack_documents(
        make_corpus_df(spark, enumerate(texts)), get_tokenizer_path(), 2, 64, retrieval
    )
    expected = compute_expected_packing(
        [[*tokenizer.encode(text).ids, 2] for text in texts], 64
    )
    assert to_multiset(packed_df.drop("doc_tokens", "ids")) == to_multiset(expected)


def test_many_low_impact_terms_outscore_one_high_impact_term(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    words = sorted(
        word for word in tokenizer.get_vocab() if word.isascii() and word.isalpha()
    )
    words = [
        word for word in words if word.islower() and len(tokenizer.encode(word)) == 1
    ]
    high_impact_terms = words[:40]
    low_impact_terms = words[40:140]
    assert len(low_impact_terms) == 100
    texts = [
        high_impact_terms * 5 + low_impact_terms,
        *([word] for word in high_impact_terms),
        low_impact_terms,
    ]
    packed_df = pack_documents(
        make_corpus_df(spark, enumerate(map(" ".join, texts))), get_tokenizer_path(), 2
    )
    assert [n for _, n in sorted(rows(packed_df.select("offset", "doc_id")))[:2]] == [
        0,
        41,
    ]


def test_packs_duplicates_together_in_multi_shard_corpus(spark):
    rng = Random(5)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    words = sorted(
        word for word in tokenizer.get_vocab() if word.isascii() and word.isalpha()
    )
    words = rng.sample(words, 60)
    texts = [" ".join(rng.sample(words, 15)) for _ in range(300)]
    docs_df = make_corpus_df(spark, enumerate(texts * 2))
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(), 2, 256, RetrievalConfig(shard_tokens=1000)
    )
    sequences_by_doc = defaultdict(set)
    sequence_lengths = Counter()
    for doc_id, sequence_id, length in rows(
        packed_df.select("doc_id", "sequence_id", "length")
    ):
        sequences_by_doc[doc_id].add(sequence_id)
        sequence_lengths[sequence_id] += length
    # Only a sequence boundary may separate a text from its duplicate.
    assert sum(
        not sequences_by_doc[n] & sequences_by_doc[n + 300] for n in range(300)
    ) < len(sequence_lengths)
    assert sum(length < 256 for length in sequence_lengths.values()) <= 1


def test_packs_every_token_once_without_gaps_regardless_of_partitioning(spark):
    rng, window_size = Random(2), 64
    texts = [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(150)] + [
        "the " * 63
    ] * 70
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(generate_words(rng, 9000))]),
        (None, "no id"),
    ]
    single_partition_df, multi_partition_df = (
        pack_documents(
            make_corpus_df(spark, docs, n),
            get_tokenizer_path(),
            2,
            window_size,
            RetrievalConfig(shard_tokens=9000),
        )
        for n in (1, 4)
    )
    segments = rows(single_partition_df)
    assert to_multiset(segments) == to_multiset(multi_partition_df)
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for doc_id, start, length, _, sequence_id, offset, ids in sorted(
        segments, key=lambda row: row[4:6]
    ):
        assert (start, offset, 4 * length) == (
            len(tokens_by_doc[doc_id]),
            sequence_lengths[sequence_id],
            len(ids),
        )
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
        sequence_lengths[sequence_id] += length
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 2] for n, text in docs
    }
    assert all(
        doc_tokens == len(tokens_by_doc[doc_id])
        for doc_id, _, _, doc_tokens, *_ in segments
    )
    assert max(
        sequence_lengths.values()
    ) == window_size and sequence_lengths.total() >= 0.99 * window_size * len(
        sequence_lengths
    )


def test_packs_documents_of_same_topic_together(spark):
    rng = Random(3)
    topics = [
        "ship sail harbour anchor",
        "bread flour oven yeast",
        "star planet orbit comet",
    ]
    docs = [
        (n, "the and of " + " ".join(rng.choices(topics[n % 3].split(), k=9)))
        for n in range(150)
    ]
    packed_df = pack_documents(
        make_corpus_df(spark, docs), get_tokenizer_path(), 2, window=64
    )
    topics_by_sequence = defaultdict(set)
    for doc_id, sequence_id in rows(packed_df.select("doc_id", "sequence_id")):
        topics_by_sequence[sequence_id].add(doc_id % 3)
    assert sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 2


def test_packs_each_duplicate_row_and_handles_empty_input(spark):
    packed_df = pack_documents(
        make_corpus_df(spark, [(1, "the"), (1, "the")]), get_tokenizer_path(), 2
    )
    assert sorted(rows(packed_df.select("doc_id", "length", "offset"))) == [
        (1, 2, 0),
        (1, 2, 2),
    ]
    assert (
        rows(pack_documents(make_corpus_df(spark, []), get_tokenizer_path(), 2)) == []
    )
