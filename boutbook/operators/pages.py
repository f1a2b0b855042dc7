"""Deduplicate the download log to one page per URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.operators.skew import skew_join

# Summed over a download log, this gives a checksum that changes whenever the set of fetches does.
FETCH_HASH = "CAST(xxhash64(fetch_id, url, fetched_at) AS decimal(28))"


def get_latest_pages(
    fetches: DataFrame, columns: tuple[str, ...] = ("html",)
) -> DataFrame:
    """Return each ``url`` with ``columns`` from its latest fetch that has HTML, or nulls if none.

    Partial aggregation keeps only the latest page per URL in each task, so a frequently fetched
    URL adds almost nothing to the shuffle.
    """
    recency = F.expr("CASE WHEN html IS NOT NULL THEN struct(fetched_at, fetch_id) END")
    latest = fetches.groupBy("url").agg(
        F.max_by(F.struct(*columns), recency).alias("page")
    )
    return latest.select("url", "page.*")


def mark_found(urls: DataFrame, stored_urls: DataFrame) -> DataFrame:
    """Add a ``found`` column indicating whether the row's URL is in ``stored_urls``."""
    joined = skew_join(
        urls, stored_urls.selectExpr("url", "true AS found"), "url", "left"
    )
    return joined.fillna({"found": False})


def describe_corpus(corpus: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each URL's fetch count, plus the fetch metadata and digest of its page, if any."""
    fetch_counts = fetches.groupBy("url").agg(
        F.count_distinct("fetch_id").alias("fetches")
    )
    digest = F.sha2("html", 256).alias("html_sha256")
    page_metadata = corpus.select("url", "fetch_id", "fetched_at", "status", digest)
    return page_metadata.join(fetch_counts, "url", "right")
