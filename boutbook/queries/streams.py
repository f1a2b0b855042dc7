"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.queries.loads import union_tables_with_source
from boutbook.sources.catalog import (
    read_live_tables,
    read_table,
    read_snapshot_archive,
    stream_table,
    create_trial_store,
)
from boutbook.sources.store import create_scratch_store
from boutbook.streaming import fetches
from boutbook.streaming.notices import start_snapshot_event_loader
from boutbook.streaming.performances import RunningRecords


def stream_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's win/loss record from the latest version of its page."""
    job = fetches.PageRecords(create_scratch_store(spark, "page-records"))
    return job.catch_up(stream_table(spark, data_dir, "athlete_pages"))


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert matches from fetched pages, keeping the latest version of each match."""
    job = fetches.LatestMatches(create_scratch_store(spark, "matches"))
    return job.catch_up(stream_table(spark, data_dir, "athlete_pages"))


def stream_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl frontier: discovered URLs that have no readable page yet."""
    roster_pages = read_table(spark, data_dir, "roster_pages")
    job = fetches.CrawlQueue(create_scratch_store(spark, "queue"), roster_pages)
    return job.catch_up(stream_table(spark, data_dir, "athlete_pages"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fetch, failure and byte counts for a running crawl."""
    job = fetches.FetchHealth(create_scratch_store(spark, "health"))
    return job.catch_up(stream_table(spark, data_dir, "athlete_pages"))


def stream_match_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches seen on both athletes' pages within a day, and whether the results agree."""
    job = fetches.MatchConfirmations(create_scratch_store(spark, "confirmations"))
    return job.catch_up(stream_table(spark, data_dir, "athlete_pages"))


def stream_athlete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the athlete report incrementally from the performance stream."""
    live_tables = read_live_tables(spark, data_dir)
    job = RunningRecords(
        create_scratch_store(spark, "records"), live_tables.athlete, live_tables.match
    )
    return job.catch_up(stream_table(spark, data_dir, "db_performance"))


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live tables after processing snapshot completion events."""
    store = create_trial_store(spark, data_dir)
    events = stream_table(spark, data_dir, "snap_events")
    start_snapshot_event_loader(
        events, read_snapshot_archive(spark, data_dir), store
    ).awaitTermination()
    return union_tables_with_source(store.current())
