"""Jobs that publish derived tables, with storage layouts optimized for their read patterns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutbook.operators.changes import build_match_versions
from boutbook.operators.extraction import SiteConfig, page_records
from boutbook.operators.page_audits import find_malformed_rows, get_parse_outcomes
from boutbook.operators.pages import get_latest_pages
from boutbook.operators.screening import accepted_matches
from boutbook.reports.records import match_history
from boutbook.reports.submissions import get_specialists_by_method
from boutbook.sources.loose_files import read_html_files
from boutbook.sources.scratch import materialize
from boutbook.sources.snapshots import SnapshotSource
from boutbook.sources.store import TableStore, Version
from boutbook.tables import Tables, union_all

METHOD_BUCKETS = 8


def _publish(
    store: TableStore, table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    version = store.amend(
        store.current(), {table_name: store.write(table_name, df, partition_by)}
    )
    return version.read(table_name).select(*df.columns)


def publish_html_files(
    folder: str, store: TableStore, encoding: str | None = None
) -> Version:
    """Compact a folder of HTML files, which are slow to list and open, into the ``pages`` table.

    The encoding is detected per file unless ``encoding`` is given. Files that cannot be decoded are
    excluded and listed in ``undecodable`` with the reason.
    """
    files = materialize(read_html_files(store.spark, folder, encoding))
    pages = files.filter("error IS NULL").select("page_no", "html", "n_bytes")
    undecodable = files.filter("error IS NOT NULL").selectExpr(
        "path", "encoding", "error AS reason"
    )
    return store.amend(store.current(), {"pages": pages, "undecodable": undecodable})


def publish_parse_report(
    fetches: DataFrame, store: TableStore, site: SiteConfig = SiteConfig()
) -> Version:
    """Publish each fetched URL's parse outcome as ``report`` and malformed rows as ``quarantine``."""
    pages = get_latest_pages(fetches).withColumn("stored", F.isnotnull("html"))
    records = materialize(
        page_records(pages, site).select(
            "url", "stored", "has_table", "row_idx", "error"
        )
    )
    return store.publish(
        {
            "report": get_parse_outcomes(records),
            "quarantine": find_malformed_rows(records),
        }
    )


def publish_match_history(live_tables: Tables, store: TableStore) -> DataFrame:
    """Publish the wide performance table partitioned by year. Rebalancing splits skewed years."""
    history = match_history(live_tables).hint("rebalance", "year")
    return _publish(store, "match_history", history, ["year"])


def publish_match_versions(
    source: SnapshotSource, snapshot_names: Sequence[str], store: TableStore
) -> DataFrame:
    """Publish the version history of each match across the given snapshots, oldest first."""
    matches = (
        source.read(name).match.withColumn("snapshot", F.lit(name))
        for name in snapshot_names
    )
    versions = build_match_versions(
        accepted_matches(union_all(matches), ["snapshot"]), snapshot_names
    )
    return _publish(store, "match_versions", versions)


def _method_bucket(method: Column) -> Column:
    """Hash a method to a bucket. Methods are high-cardinality free text, unfit for partition paths."""
    return F.pmod(F.hash(method), F.lit(METHOD_BUCKETS))


def publish_specialists(live_tables: Tables, store: TableStore) -> DataFrame:
    """Publish the specialists for all methods, bucketed and sorted for fast lookup by method."""
    specialists = (
        get_specialists_by_method(live_tables)
        .withColumn("bucket", _method_bucket(F.col("method")))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "method")
    )
    return _publish(store, "specialists", specialists, ["bucket"]).drop("bucket")


def read_specialists(store: TableStore, method: str) -> DataFrame:
    """Read the specialists for one method, using partition pruning to scan only its bucket."""
    specialists = store.current().read("specialists")
    predicate = (F.col("bucket") == _method_bucket(F.lit(method))) & (
        F.col("method") == method
    )
    return specialists.filter(predicate).drop("bucket", "method")
