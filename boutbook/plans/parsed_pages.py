"""Incremental parsing: persist results across crawls and parse only new or changed pages.

The store has two tables: ``records``, the ``page_records`` output for every current page with a
``digest`` of its HTML, and ``mentions``, the links that a crawl follows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.concurrency import run_concurrently
from boutbook.operators.crawl import get_first_mentions
from boutbook.operators.extraction import (
    SiteConfig,
    get_first_row_per_page,
    page_records,
    filter_valid_rows,
)
from boutbook.operators.pages import get_latest_pages
from boutbook.operators.removal import DeletionFilter
from boutbook.operators.skew import hint_shuffle_join, skew_join
from boutbook.sources.page_shelf import MAX_BROADCAST_URLS
from boutbook.sources.rewrites import revise_table
from boutbook.sources.scratch import materialize, materialize_with_metrics
from boutbook.sources.store import TableStore, Version

_DIGEST = "unhex(sha2(html, 256)) AS digest"
_OF_THE_PAGE = ("digest", "has_table")


def _parse(pages: DataFrame, layout: SiteConfig) -> DataFrame:
    return page_records(pages.selectExpr("*", _DIGEST), layout)


def _read_digests(version: Version) -> DataFrame:
    return get_first_row_per_page(version.read("records")).select("url", "digest")


def _diff_digests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare old and new digests and return the ``change_type`` of every URL on either side."""
    joined = new.join(old.withColumnRenamed("digest", "former"), "url", "full")
    change_expr = """CASE WHEN digest IS NULL THEN 'gone' WHEN former IS NULL THEN 'new'
                     WHEN digest = former THEN 'same' ELSE 'changed' END AS change_type"""
    return joined.selectExpr("url", change_expr)


def parse_changed_pages(
    fetches: DataFrame, store: TableStore, layout: SiteConfig = SiteConfig()
) -> Version:
    """Incrementally update the store to match a full parse of the latest pages in a fetch log.

    A page is parsed only if its HTML differs from the stored version of its URL, regardless of
    which fetch it came from. Change detection shuffles digests rather than HTML. All rows of a
    changed page are replaced, and rows for URLs no longer in the log are deleted. Unaffected files
    are not rewritten, and nothing is published if no page changed. Changing ``layout`` triggers a
    full reparse.
    """
    version = store.current()
    valid_fetches = fetches.filter("html IS NOT NULL")
    if version.notes.get("layout") != repr(layout):
        records = store.write(
            "records", _parse(get_latest_pages(valid_fetches), layout)
        )
        mentions = get_first_mentions(filter_valid_rows(records.read(store.spark)))
        tables = {"records": records, "mentions": mentions}
        return store.publish(tables, {"layout": repr(layout)}, version)

    # Selecting the latest fetches sorts the rows, so replace the HTML with its digest first.
    hashed = valid_fetches.selectExpr("* EXCEPT (html)", _DIGEST, "'' AS html")
    latest_digests = get_latest_pages(hashed, ("digest",))
    changes = _diff_digests(_read_digests(version), latest_digests).filter(
        "change_type <> 'same'"
    )
    changes, metrics = materialize_with_metrics(changes, urls=F.count("*"))
    if not metrics["urls"]:
        return version
    if metrics["urls"] <= MAX_BROADCAST_URLS:
        pages = get_latest_pages(
            valid_fetches.join(F.broadcast(changes), "url", "left_semi")
        )
    else:
        changes = hint_shuffle_join(changes)
        pages = get_latest_pages(valid_fetches).join(changes, "url", "left_semi")
    records = materialize(_parse(pages, layout))
    stale_urls = changes.filter("change_type <> 'new'").select("url")
    updates = {
        "records": (DeletionFilter([stale_urls]), records),
        "mentions": (
            DeletionFilter([stale_urls.toDF("page")]),
            get_first_mentions(filter_valid_rows(records)),
        ),
    }
    writes = {
        name: partial(revise_table, store, name, version.stored[name], *update)
        for name, update in updates.items()
    }
    return store.amend(version, run_concurrently(store.spark, writes))


def read_match_rows(version: Version) -> DataFrame:
    """Read a version's stored match rows, equivalent to running ``match_rows`` on its pages."""
    return version.read("records").filter("row_idx IS NOT NULL").drop(*_OF_THE_PAGE)


def diff_pages(before: Version, after: Version) -> DataFrame:
    """Summarize how each page in ``after`` has changed since ``before``.

    Returns ``url``, ``change_type`` ('new', 'changed' or 'same'), the current ``good_rows`` and
    ``bad_rows`` counts, and the number of distinct valid rows added and removed. Row position is
    ignored, so a corrected row counts as both added and removed, and a moved row as neither.
    """
    change_types = _diff_digests(_read_digests(before), _read_digests(after)).filter(
        "change_type <> 'gone'"
    )
    change_types = materialize(change_types)
    old, new = (
        filter_valid_rows(read_match_rows(version)).drop("row_idx")
        for version in (before, after)
    )
    all_rows = old.withColumn("is_new", F.lit(False)).union(
        new.withColumn("is_new", F.lit(True))
    )
    diff_counts = (
        skew_join(
            all_rows, change_types.filter("change_type <> 'same'"), "url", "left_semi"
        )
        .groupBy(*new.columns)
        .agg(
            F.expr("bool_and(is_new) AS added"),
            F.expr("NOT bool_or(is_new) AS removed"),
        )
        .groupBy("url")
        .agg(
            *(
                F.count_if(change).alias(f"rows_{change}")
                for change in ("added", "removed")
            )
        )
    )
    count_exprs = [
        "count(row_idx) - count(error) AS good_rows",
        "count(error) AS bad_rows",
    ]
    row_counts = after.read("records").groupBy("url").agg(*map(F.expr, count_exprs))
    return (
        change_types.join(row_counts, "url").join(diff_counts, "url", "left").fillna(0)
    )
