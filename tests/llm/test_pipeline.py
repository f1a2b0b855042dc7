"""Pipeline tests on synthetic documents with one injected defect per stage."""

import pyarrow.parquet as pq
from boutbook.llm.queries import read_corpus_table
from boutbook.llm.stages import select_kept_documents, select_keyed_texts, store
from tests.llm.support import make_corpus_df
from tests.support.frames import make_arrow_table, to_multiset, rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
GIBBERISH = "qwxz jjkv " * 20


def write_corpus_folder(output_dir, texts: dict, benchmark_items: list[tuple]) -> str:
    docs = [
        (
            doc_id,
            text,
            None if text == GIBBERISH else "en",
            doc_id and "src",
            len(text) if text else None,
        )
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs + docs[:1]),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark_items),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_duplicate_rows_are_kept_at_most_once(spark):
    expected = [(1, "a"), (1, "b"), (3, None), (None, "a"), (None, "a")]
    docs_df = make_corpus_df(
        spark, [*expected, (1, "a"), (2, "a"), (2, "a"), (3, None)]
    )
    result_df = select_kept_documents(
        docs_df, select_keyed_texts(docs_df).selectExpr("*", "NOT doc_id <=> 2 AS kept")
    )
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)
