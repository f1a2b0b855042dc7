"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import make_df

# Edge cases for tokenization, encoding and case conversion.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Éa  éA\vΣς",
    "a\N{NO-BREAK SPACE}b \0 🥋",
    "\n\nx\n",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "text_hash chunks positions shard size group lane key digest payload files a.b".split()


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_corpus_df(
    spark: SparkSession, docs: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns to test name collisions."""
    df = make_df(spark, "doc_id bigint, text string", docs)
    return with_conflicting_columns(df.repartition(num_partitions))


def words_of(
    text: str | None, pattern: str = r"[^ \t-\r]+", lower: bool = False
) -> list[str]:
    text_bytes = (text or "").encode()
    return re.findall(pattern, (text_bytes.lower() if lower else text_bytes).decode())


def generate_words(rng: Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def run_reference_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the corpus tables in ``data_dir`` with DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    cursor = connection.execute(sql)
    return [column[0] for column in cursor.description], cursor.fetchall()
