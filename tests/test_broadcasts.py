"""Tests that tables that scale with the site are not broadcast, even when their files are small."""

import pytest

from boutbook.operators import crawl
from boutbook.plans import parsed_pages
from boutbook.queries import audits, loads, models, pages
from boutbook.sources.catalog import read_table
from boutbook.sources.store import create_scratch_store
from boutbook.tables import stack_tables
from tests.support.frames import executed_plans, rows


def filter_broadcast_plans(plans: list[str]) -> list[str]:
    assert plans
    return [plan for plan in plans if "BroadcastExchange" in plan]


@pytest.mark.parametrize(
    "query",
    [
        loads.load_snapshot_with_quarantine,
        audits.record_changes,
        models.unlinked_name_candidates,
        models.resolve_athlete_aliases,
    ],
)
def test_query_does_not_broadcast_tables(spark, awkward_dir, query):
    with executed_plans(spark) as plans:
        rows(query(spark, awkward_dir))
    assert not filter_broadcast_plans(plans)


def test_site_tables_does_not_broadcast_athletes(spark, awkward_dir):
    athletes = read_table(spark, awkward_dir, "db_athlete")
    crawl_result = crawl.CrawlResult(
        athletes, crawl.select_crawlable_athletes(athletes)
    )
    tables = crawl.site_tables(
        crawl_result, pages.read_stored_site(spark, awkward_dir).rows()
    )
    with executed_plans(spark) as plans:
        assert rows(stack_tables(tables.by_name()))
    assert not filter_broadcast_plans(plans)


def test_changed_urls_are_not_broadcast_above_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(parsed_pages, "MAX_BROADCAST_URLS", 0)
    fetches = read_table(spark, awkward_dir, "athlete_pages")
    store = create_scratch_store(spark, "parsed")
    initial_version = parsed_pages.parse_changed_pages(fetches, store)
    changed_fetches = fetches.selectExpr("* EXCEPT (html)", "html || ' ' AS html")
    with executed_plans(spark) as plans:
        assert (
            parsed_pages.parse_changed_pages(changed_fetches, store).number
            > initial_version.number
        )
    assert not filter_broadcast_plans(plans)
