"""Queries over the stored web pages: extraction, the crawl and its audits."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.operators import extraction, page_audits, pages
from boutbook.operators.crawl import count_opponent_mentions
from boutbook.plans import derived
from boutbook.plans.extract import (
    CrawlLimit,
    SiteCrawl,
    StoredSite,
    extract_plain,
    extract_snapshot,
)
from boutbook.plans.parsed_pages import diff_pages, parse_changed_pages
from boutbook.plans.refresh import refresh
from boutbook.sources.catalog import read_table
from boutbook.sources.csv_files import read_csv_records
from boutbook.sources.page_shelf import PageShelf
from boutbook.sources.scratch import new_scratch_path
from boutbook.sources.snapshots import create_scratch_snapshot_folder
from boutbook.sources.store import create_scratch_store
from boutbook.tables import stack_tables

RUN_DATE = date(2025, 7, 8)
EARLIER_RUN = datetime(2025, 7, 6, tzinfo=UTC)


def read_stored_site(spark: SparkSession, data_dir: str) -> StoredSite:
    return StoredSite(
        read_table(spark, data_dir, "roster_pages"),
        read_table(spark, data_dir, "athlete_pages"),
    )


def _create_crawl(spark: SparkSession, data_dir: str) -> SiteCrawl:
    return SiteCrawl(
        read_stored_site(spark, data_dir), new_scratch_path(spark, "crawl")
    )


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fetch log to the latest stored page per URL and return each page's metadata."""
    fetches = read_table(spark, data_dir, "athlete_pages")
    page_store = PageShelf.stock(fetches, create_scratch_store(spark, "corpus"))
    return pages.describe_corpus(page_store.all_pages(), fetches)


def extract_roster(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract athlete ids, names and profile URLs from the roster."""
    roster_pages = read_table(spark, data_dir, "roster_pages")
    return extraction.extract_roster_entries(roster_pages, strict=strict).drop("team")


def extract_match_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract the rows of every profile's record table, including malformed rows."""
    return extraction.match_rows(
        read_stored_site(spark, data_dir).pages(), strict=strict
    )


def refresh_changed_pages(
    spark: SparkSession, data_dir: str, since: datetime = EARLIER_RUN
) -> DataFrame:
    """Parse pages fetched before ``since``, incrementally parse later ones, and return the diff."""
    fetches = read_table(spark, data_dir, "athlete_pages")
    store = create_scratch_store(spark, "parsed")
    baseline = parse_changed_pages(fetches.filter(F.col("fetched_at") < since), store)
    return diff_pages(baseline, parse_changed_pages(fetches, store))


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table cells from every profile to expose fields the parsed record omits."""
    return extraction.parse_table_cells(read_stored_site(spark, data_dir).pages())


def page_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse outcome of each fetched URL to detect page layout changes."""
    fetches = read_table(spark, data_dir, "athlete_pages")
    return derived.publish_parse_report(
        fetches, create_scratch_store(spark, "parsing")
    ).read("report")


def distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct matches across all pages and where each variant appears."""
    return page_audits.find_match_variants(read_stored_site(spark, data_dir).rows())


def one_sided_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that are missing from, or conflict with, the linked opponent's page."""
    return page_audits.find_unconfirmed_listings(
        read_stored_site(spark, data_dir).records()
    )


def frequent_opponent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency opponent names to detect placeholders."""
    return page_audits.find_frequent_names(read_stored_site(spark, data_dir).rows())


def crawl_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile reachable from the roster, its crawl depth and whether it is stored."""
    crawl = _create_crawl(spark, data_dir)
    return pages.mark_found(
        crawl.urls(), extraction.get_first_row_per_page(crawl.records())
    )


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reachable profiles with no stored page, and stored pages the crawl cannot reach."""
    crawl = _create_crawl(spark, data_dir)
    return page_audits.find_gaps(crawl.urls(), crawl.records())


def resolve_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete found in a crawl with a deterministic id and a mention count."""
    crawl = _create_crawl(spark, data_dir)
    return count_opponent_mentions(crawl.athletes(), crawl.rows())


def extract_site_snapshot(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    cap: CrawlLimit | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Crawl the site into a Parquet snapshot, and return the union of its tables."""
    snapshots = create_scratch_snapshot_folder(spark)
    name = extract_snapshot(
        read_stored_site(spark, data_dir), snapshots, name, cap, run_date
    )
    return stack_tables(snapshots.read(name).by_name())


def extract_capped_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a test extract that caps the athletes crawled at 1.5 times the roster size."""
    return extract_site_snapshot(
        spark, data_dir, "test", cap=lambda roster_size: roster_size * 3 // 2
    )


def extract_site_csv(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Crawl the site into CSV files, and return the text of every record in them."""
    output_dir = new_scratch_path(spark, "csv")
    extract_plain(read_stored_site(spark, data_dir), csv_folder=output_dir, cap=cap)
    return (
        read_csv_records(spark, output_dir)
        .filter("record_no > 0")
        .select("table_name", "record")
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract and load the stored pages, then return the athlete records report."""
    site = read_stored_site(spark, data_dir)
    live_store = create_scratch_store(spark, "live")
    return refresh(site, create_scratch_snapshot_folder(spark), live_store, run_date)
