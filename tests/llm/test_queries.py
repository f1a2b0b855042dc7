"""Tests for the corpus queries on the sample tables."""

import os
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from boutbook.llm import queries, queries_sql
from boutbook.llm.sharding import assign_shards
from tests.llm.support import run_reference_sql
from tests.llm.test_alignment import compute_expected_summaries
from tests.llm.test_suffix_dedup import compute_expected_byte_dedup
from tests.support.frames import to_multiset, rows, build_sql_test_params


@pytest.mark.parametrize(("query", "sql"), build_sql_test_params(queries, queries_sql))
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    result_df, (columns, expected) = query(spark, medium_dir), run_reference_sql(
        medium_dir, sql
    )
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )


def test_detects_declared_language_of_documents_and_pages(spark, small_dir):
    declared_sql = """SELECT doc_id, NULL, lang FROM documents UNION ALL
                SELECT NULL, page_id, regexp_extract(html, 'lang="(..)"', 1) FROM pages"""
    expected = to_multiset(run_reference_sql(small_dir, declared_sql)[1])
    actual = to_multiset(
        queries.document_languages(spark, small_dir).select(
            "doc_id", "page_id", "language"
        )
    )
    assert actual.total() == expected.total() and (actual - expected).total() <= 2


def test_nearest_neighbour_search_has_high_recall(spark, large_dir):
    exact_knn_sql = """
        SELECT q.vec_id, v.vec_id FROM embeddings q JOIN embeddings v ON v.vec_id <> q.vec_id
        WHERE q.vec_id % 20 = 0 QUALIFY 20 >= row_number() OVER (
            PARTITION BY q.vec_id ORDER BY list_dot_product(q.embedding, v.embedding) DESC)"""
    expected = set(run_reference_sql(large_dir, exact_knn_sql)[1])
    actual = rows(
        queries.nearest_embeddings(spark, large_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_sixteen_shards_are_balanced_by_byte_size(spark, medium_dir):
    texts = run_reference_sql(medium_dir, "SELECT doc_id, encode(text) FROM documents")[
        1
    ]
    manifest_df = queries.document_shards(spark, medium_dir)
    assert to_multiset(
        manifest_df.select("doc_id", "size", "text_crc32")
    ) == to_multiset((doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts)
    sizes = dict(rows(manifest_df.groupBy("shard").sum("size")))
    assert set(sizes) == set(range(16)) and max(sizes.values()) <= 1.01 * min(
        sizes.values()
    )


def test_shards_are_balanced_by_tokenizer_token_count(spark, medium_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    encode = Tokenizer.from_file(path).encode
    texts = run_reference_sql(medium_dir, "SELECT doc_id, text FROM documents")[1]
    manifest_df = queries.document_shards(spark, medium_dir)
    assert to_multiset(manifest_df.select("doc_id", "tokens")) == to_multiset(
        (doc_id, len(encode(text, add_special_tokens=False))) for doc_id, text in texts
    )
    baseline_df = assign_shards(
        queries.read_corpus_table(spark, medium_dir, "documents")
    ).drop("tokens")
    max_load, baseline_max_load = (
        max(load for _, load in rows(df.groupBy("shard").sum("tokens")))
        for df in (
            manifest_df,
            baseline_df.join(manifest_df.select("doc_id", "tokens"), "doc_id"),
        )
    )
    assert max_load < baseline_max_load


def test_line_dedup_trims_later_duplicates_of_multiline_text(spark, small_dir):
    duplicates_sql = """SELECT doc_id FROM documents WHERE len(string_split(text, chr(10))) > 3
                QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)"""
    deduped_df = queries.documents_without_repeated_lines(spark, small_dir)
    trimmed_ids = set(rows(deduped_df.where("n_bytes_removed > 0").select("doc_id")))
    assert (
        set() < set(run_reference_sql(small_dir, duplicates_sql)[1]) <= trimmed_ids
        and len(trimmed_ids) < 50
    )


def test_packs_all_documents_with_minimal_padding(spark, small_dir):
    chunks = queries.packed_documents(spark, small_dir).toPandas()
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert chunks.doc_id.nunique() == len(
        run_reference_sql(small_dir, "FROM documents")[1]
    )
    assert sequence_lengths.max() == 4096 and (sequence_lengths < 4096).sum() <= 1


def test_byte_dedup_matches_brute_force(spark, medium_dir):
    expected = compute_expected_byte_dedup(
        run_reference_sql(medium_dir, "SELECT doc_id, text FROM documents")[1]
    )
    assert to_multiset(
        queries.documents_without_repeated_bytes(spark, medium_dir)
    ) == to_multiset(
        (*counts, len(spans), sha256(deduped).hexdigest())
        for *counts, spans, deduped in expected
    )


def test_token_alignments_match_sequential_reference(spark, small_dir):
    docs = run_reference_sql(small_dir, "SELECT doc_id, text FROM documents")[1]
    assert to_multiset(queries.token_alignments(spark, small_dir)) == to_multiset(
        compute_expected_summaries(docs)
    )
