"""Bucketed storage of the latest page per URL, for lookups without a full table scan.

Pages are bucketed by URL hash. A lookup reads only the bucket files for the requested URLs and
broadcasts or shuffles the URL side of the join, so the HTML is never shuffled again.

New fetches in the log are appended as another layer with the same bucketing. All versions of a
page share a bucket across layers, so readers can select the latest without a shuffle.
"""

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from boutbook.operators.pages import FETCH_HASH, get_latest_pages
from boutbook.sources.buckets import MAX_BUCKETS, BucketSpec, is_in_buckets
from boutbook.sources.store import FILE_NAME_COLUMN, StoredTable, TableStore, Version

PAGES_PER_BUCKET = 1024
MAX_BROADCAST_URLS = 200_000
# A lookup opens one file per bucket and layer, so the table is rebuilt beyond this many layers.
MAX_LAYERS = 8

_OF_A_PAGE = ("html", "fetch_id", "fetched_at", "status")


def _choose_bucket_spec(urls: int, num_partitions: int) -> BucketSpec:
    """Choose a bucket count that is a divisor or multiple of the shuffle partition count.

    Bucketing and shuffling by URL use the same hash, so pages can be written without reshuffling.
    """
    min_buckets = min(max(ceil(urls / PAGES_PER_BUCKET), 2), MAX_BUCKETS)
    candidates = (
        n
        for n in range(min_buckets, MAX_BUCKETS)
        if num_partitions % n == 0 or n % num_partitions == 0
    )
    return BucketSpec(
        ["url"],
        next(candidates, MAX_BUCKETS - MAX_BUCKETS % num_partitions or MAX_BUCKETS),
    )


def _can_append_layer(table: StoredTable, urls: int) -> bool:
    """Check that appending stays within ``MAX_LAYERS`` and twice the target bucket size."""
    return (
        len(table.paths) < MAX_LAYERS
        and urls <= 2 * table.buckets.count * PAGES_PER_BUCKET
    )


def _detect_log_changes(fetches: DataFrame, version: Version) -> tuple[Row, str | None]:
    """Return a log summary, plus an incremental filter if changes since ``version`` are append-only.

    The last fetch id and timestamp are each tried as a high-water mark. A filter is used only if
    the fetches it excludes match the stored ``digest`` exactly.
    """
    filters = []
    if version.notes.get("log") and "last_fetch" in version.notes:
        last_id, last_time = version.notes["last_fetch"]
        filters = [
            f"fetch_id > {last_id:d}L",
            f"fetched_at > timestamp_micros({last_time:d}L)",
        ]
    summary = fetches.selectExpr(
        *(f"string(sum(IF({predicate}, NULL, {FETCH_HASH})))" for predicate in filters),
        f"string(sum({FETCH_HASH})) AS digest",
        "array(max(fetch_id), unix_micros(max(fetched_at))) AS last_fetch",
        "approx_count_distinct(url) AS urls",
    ).first()
    valid_filters = (
        predicate
        for predicate, digest in zip(filters, summary)
        if digest == version.notes["log"]
    )
    return summary, next(valid_filters, None)


class PageShelf:
    """The bucketed ``pages`` table, holding ``url``, ``html`` and fetch metadata."""

    def __init__(self, version: Version):
        self._spark = version.spark
        self.table = version.stored["pages"]

    @classmethod
    def stock(cls, fetches: DataFrame, store: TableStore) -> "PageShelf":
        """Write the latest pages from a fetch log, unless the store is already up to date.

        Fetches are identified by id, URL and timestamp, so change detection reads no HTML.
        Append-only changes are written incrementally; any other change triggers a full rebuild.
        """
        version = store.current()
        existing_table, (summary, incremental_filter) = version.stored.get(
            "pages"
        ), _detect_log_changes(fetches, version)
        if existing_table and version.notes.get("log") == summary.digest:
            return cls(version)
        valid_fetches = fetches.filter("html IS NOT NULL")
        if incremental_filter and _can_append_layer(existing_table, summary.urls):
            layer = get_latest_pages(
                valid_fetches.filter(incremental_filter), _OF_A_PAGE
            )
            pages = version.extended(
                "pages", store.write("pages", layer, buckets=existing_table.buckets)
            )
        else:
            num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
            buckets = _choose_bucket_spec(summary.urls, num_partitions)
            pages = store.write(
                "pages", get_latest_pages(valid_fetches, _OF_A_PAGE), buckets=buckets
            )
        metadata = {"log": summary.digest, "last_fetch": summary.last_fetch}
        return cls(store.amend(version, {"pages": pages}, metadata))

    @cached_property
    def _rows(self) -> DataFrame:
        return self.table.read(self._spark, with_file_name=True)

    @property
    def capacity(self) -> int:
        """Approximate number of pages the buckets were sized for."""
        return self.table.buckets.count * PAGES_PER_BUCKET

    def _latest(self, pages: DataFrame) -> DataFrame:
        return (
            get_latest_pages(pages, _OF_A_PAGE) if len(self.table.paths) > 1 else pages
        )

    def all_pages(self) -> DataFrame:
        return self._latest(self._rows.drop(FILE_NAME_COLUMN))

    def pages(self, urls: DataFrame) -> DataFrame:
        """Return the latest page for each distinct requested URL found in the table."""
        buckets = self.table.buckets
        urls = urls.select("url")
        counts_by_bucket = dict(urls.groupBy(buckets.number()).count().collect())
        if sum(counts_by_bucket.values()) <= MAX_BROADCAST_URLS:
            urls = F.broadcast(urls)
        else:
            urls = buckets.align(urls.distinct()).hint("shuffle_hash")
        candidate_pages = self._rows.filter(
            is_in_buckets(FILE_NAME_COLUMN, counts_by_bucket)
        ).drop(FILE_NAME_COLUMN)
        return self._latest(candidate_pages.join(urls, "url", "left_semi"))
