"""Tests for caching parsed pages between crawls. All pages defined here are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from boutbook.operators.extraction import SiteConfig, match_rows
from boutbook.plans import parsed_pages
from boutbook.plans.extract import StoredSite, extract_snapshot
from boutbook.plans.parsed_pages import diff_pages, parse_changed_pages, read_match_rows
from boutbook.queries.pages import read_stored_site
from boutbook.sources.snapshots import SnapshotFolder
from boutbook.sources.store import TableStore
from tests.support import by_hand
from tests.support.frames import to_multiset, rows
from tests.support.made_up import (
    BASE_URL,
    START_TIME,
    render_opponent_cell,
    render_record_page,
    render_record_row,
    render_table_row,
)
from tests.test_extract import assert_tables_equal, make_site

ONE, TWO = (
    render_record_row(number, render_opponent_cell("Rival", "/rival"))
    for number in (1, 2)
)
PAGES_BEFORE = dict.fromkeys(
    ["/same", "/moved", "/fixed", "/emptied", "/gone"], render_record_page(ONE, TWO)
)
PAGES_AFTER = {
    "/new": render_record_page(ONE, ONE, render_table_row("short")),
    "/emptied": "<p>Busy</p>",
    "/fixed": render_record_page(ONE, TWO.replace("Armbar", "Kimura")),
    "/moved": render_record_page(TWO, ONE),
    "/same": PAGES_BEFORE["/same"],
}


@pytest.fixture
def parsed_urls(monkeypatch) -> list[str]:
    """Record the URL of every page passed to the parser."""
    urls = []
    original_page_records = parsed_pages.page_records

    def page_records_spy(pages_df, layout):
        urls.extend(
            url.removeprefix(BASE_URL) for (url,) in rows(pages_df.select("url"))
        )
        return original_page_records(pages_df, layout)

    monkeypatch.setattr(parsed_pages, "page_records", page_records_spy)
    return urls


@pytest.mark.parametrize("limit", [0, 100])
def test_only_new_and_changed_pages_are_parsed(
    spark, tmp_path, parsed_urls, monkeypatch, limit
):
    monkeypatch.setattr(parsed_pages, "MAX_BROADCAST_URLS", limit)
    store = TableStore(spark, str(tmp_path))
    site = make_site(spark, [], PAGES_AFTER)
    before = parse_changed_pages(make_site(spark, [], PAGES_BEFORE).fetches, store)
    parsed_urls.clear()
    after = parse_changed_pages(site.fetches, store)
    assert parse_changed_pages(site.fetches, store) == after == store.current()
    assert sorted(parsed_urls) == ["/emptied", "/fixed", "/moved", "/new"]
    assert to_multiset(read_match_rows(after)) == to_multiset(match_rows(site.pages()))
    assert sorted(rows(diff_pages(before, after))) == [
        (f"{BASE_URL}/emptied", "changed", 0, 0, 0, 2),
        (f"{BASE_URL}/fixed", "changed", 2, 0, 1, 1),
        (f"{BASE_URL}/moved", "changed", 2, 0, 0, 0),
        (f"{BASE_URL}/new", "new", 2, 1, 1, 0),
        (f"{BASE_URL}/same", "same", 2, 0, 0, 0),
    ]


def test_site_config_change_reparses_all_pages(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    fetches_df = make_site(spark, [], PAGES_BEFORE).fetches
    parse_changed_pages(fetches_df, store)
    reparsed_df = read_match_rows(
        parse_changed_pages(fetches_df, store, SiteConfig("https://example.net"))
    )
    assert set(rows(reparsed_df.select("opponent_url"))) == {
        ("https://example.net/rival",)
    }


def test_failed_run_preserves_previous_rows(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    original_revise_table = parsed_pages.revise_table
    before = to_multiset(
        read_match_rows(
            parse_changed_pages(make_site(spark, [], PAGES_BEFORE).fetches, store)
        )
    )

    def fail_on_mentions_table(store, table_name, *args):
        if table_name == "mentions":
            raise ConnectionError
        return original_revise_table(store, table_name, *args)

    monkeypatch.setattr(parsed_pages, "revise_table", fail_on_mentions_table)
    with pytest.raises(ConnectionError):
        parse_changed_pages(make_site(spark, [], PAGES_AFTER).fetches, store)
    assert to_multiset(read_match_rows(store.current())) == before


def test_incremental_extract_reuses_parsed_pages_and_matches_full_crawl(
    spark, awkward_dir, tmp_path, parsed_urls
):
    site = read_stored_site(spark, awkward_dir)
    snapshots = SnapshotFolder(spark, str(tmp_path))
    initial_fetches_df = site.fetches.filter(
        F.col("fetched_at") < START_TIME + timedelta(days=3)
    )
    initial_site = StoredSite(site.roster_pages, initial_fetches_df)
    extract_snapshot(initial_site, snapshots, "june")
    parsed_urls.clear()
    extract_snapshot(site, snapshots, "july")
    assert_tables_equal(
        snapshots.read("july"), by_hand.run_reference_crawl(awkward_dir)
    )
    pages = to_multiset(site.pages())
    assert (
        0
        < len(parsed_urls)
        == len(pages - to_multiset(initial_site.pages()))
        < len(pages)
    )
