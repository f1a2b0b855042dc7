"""Entry points that take ``(spark, data_dir)`` and run the corpus operators on full tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.llm import neighbours, warc
from boutbook.llm.alignment import align_tokens
from boutbook.llm.decontamination import compute_benchmark_overlap
from boutbook.llm.language import fit_text_model, identify_languages
from boutbook.llm.line_chunks import remove_repeated_chunks
from boutbook.llm.main_text import extract_main_text
from boutbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from boutbook.llm.packing import pack_documents
from boutbook.llm.sharding import assign_shards
from boutbook.llm.stages import store
from boutbook.llm.substrings import remove_repeated_passages
from boutbook.llm.suffix_dedup import remove_repeated_bytes
from boutbook.llm.tokens import with_token_counts
from boutbook.operators.skew import repartition_small_scan
from boutbook.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings`` or ``benchmark`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE
) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (by ``doc_id``) and web page (by ``page_id``).

    Pages provide a declared language and a URL. Documents only have a source, which is used as
    the host.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    pages = extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )
    texts = docs.selectExpr("doc_id", "source AS url", "text").unionByName(pages, True)
    keys = ("doc_id", "page_id")
    return identify_languages(texts, fit_text_model(docs), keys, "url", "declared_lang")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch space and summarize the records read back."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    record_cols = [
        "record_id",
        "record_type",
        "page_id",
        "refers_to",
        "fault",
        *payload_cols,
    ]
    records = store(
        warc.read_warc(spark, warc_dir).withColumns(payload_cols).select(*record_cols)
    )
    return warc.resolve_revisits(records, list(payload_cols)).selectExpr(
        "page_id",
        *payload_cols,
        "record_type",
        "original_page_id AS refers_to",
        "fault",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of each row whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.8 on word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)).drop(
        "text_hash"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line chunks from each document and report the bytes removed."""
    size_expr = "bigint(coalesce(octet_length(text), 0))"
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_chunks(
        docs.selectExpr("doc_id", "text", f"{size_expr} AS n_bytes")
    )
    return deduplicated.withColumn("n_bytes_removed", F.expr(f"n_bytes - {size_expr}"))


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate 13-word windows; return per-document counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by bytes and tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    manifest = assign_shards(
        with_token_counts(docs, _resolve_tokenizer_path(), "tokens"), tokens="tokens"
    )
    shard_cols = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return manifest.selectExpr(
        "doc_id", "size", "text_crc32", *shard_cols, "tokens", "group_split"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items using 10-word windows."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    item_cols = [
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
    ]
    overlap = compute_benchmark_overlap(*tables)
    return overlap.selectExpr("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the segments packed into 4,096-token sequences, with checksums in place of token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    segments = pack_documents(
        docs, _resolve_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT
    )
    segment_cols = ["start", "length", "crc32(ids) AS ids_crc32"]
    return store(
        segments.selectExpr(
            "doc_id", *segment_cols, "doc_tokens", "sequence_id", "offset"
        )
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the manifest."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document counts and a hash of the remainder."""
    deduplicated = remove_repeated_bytes(
        repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    )
    summary_cols = [
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    ]
    return store(
        deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_cols)
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute per-document alignment metrics between byte-level BPE and SentencePiece tokens.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    paths = (
        _resolve_tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZER_FILES
    )
    aligned = align_tokens(
        repartition_small_scan(read_corpus_table(spark, data_dir, "documents")), *paths
    )
    metric_cols = {
        "links": aligned.link_scores(),
        "groups_sha256": aligned.groups_digest(),
    }
    metrics = aligned.rows.withColumns(metric_cols)
    return store(
        metrics.select("doc_id", "n_a", "n_b", "n_groups", "links.*", "groups_sha256")
    )
