"""Individual pipeline steps, exposed for inspecting intermediate results when debugging."""

from pyspark.sql import DataFrame, SparkSession

from boutbook.functions.methods import is_finish
from boutbook.functions.names import IDENTITY_COLUMNS
from boutbook.operators import crawl
from boutbook.operators.csv_records import parse_records, split_files
from boutbook.operators.extraction import number_roster_rows
from boutbook.operators.numbering import select_top_n
from boutbook.operators.pages import mark_found
from boutbook.operators.skew import skew_join
from boutbook.plans.extract import SiteCrawl
from boutbook.queries.loads import APRIL
from boutbook.queries.pages import extract_roster, read_stored_site
from boutbook.reports.records import filter_profiled_athletes
from boutbook.sources.catalog import read_table, read_snapshot_archive
from boutbook.sources.page_shelf import PageShelf
from boutbook.sources.scratch import materialize, new_scratch_path
from boutbook.sources.store import create_scratch_store
from boutbook.tables import stack_tables


def _get_valid_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_roster(spark, data_dir).filter("error IS NULL")


def _lookup_live_opponents(
    spark: SparkSession, data_dir: str, key_kind: str
) -> DataFrame:
    opponents = route_linked(spark, data_dir).filter(f"key_kind = '{key_kind}'")
    joined = skew_join(
        opponents, pick_by_order(spark, data_dir), IDENTITY_COLUMNS, "left"
    )
    renames = {"key_value": f"opponent_{key_kind}", "id": "opponent_id"}
    return joined.drop("key_kind").withColumnsRenamed(renames)


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML that a crawl reads for each URL."""
    return read_stored_site(spark, data_dir).pages()


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input CSV files into records with values keyed by header name."""
    return parse_records(split_files(read_table(spark, data_dir, "csv_files")))


def scan_parquet_snapshot(
    spark: SparkSession, data_dir: str, name: str = APRIL
) -> DataFrame:
    """Return the union of a snapshot's three raw tables."""
    return stack_tables(read_snapshot_archive(spark, data_dir).read(name).by_name())


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id assigned to each row of each roster page, including header rows."""
    rows = number_roster_rows(read_table(spark, data_dir, "roster_pages"))
    return rows.selectExpr("id", "page_no", "row_idx", "size(cells) AS cell_count")


def crawl_budget(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Return the roster athletes to crawl, limited to ``cap`` (default: half the roster)."""
    roster = _get_valid_roster(spark, data_dir)
    cap = roster.count() // 2 if cap is None else cap
    return crawl.select_crawlable_athletes(select_top_n(roster, ["id"], cap))


def join_frontier_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether a page is available for each roster athlete."""
    page_store = PageShelf.stock(
        read_stored_site(spark, data_dir).fetches, create_scratch_store(spark, "corpus")
    )
    athletes = materialize(
        crawl.select_crawlable_athletes(_get_valid_roster(spark, data_dir))
    )
    return mark_found(athletes, page_store.pages(athletes))


def split_match_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the matches on all pages and each page owner's performances.

    Owner ids are assigned by the crawl and are null only for owners it cannot reach by a link.
    """
    site_crawl = SiteCrawl(
        read_stored_site(spark, data_dir), new_scratch_path(spark, "crawl")
    )
    performances = crawl.extract_page_performances(
        site_crawl.rows(), site_crawl.athletes().readers
    )
    return stack_tables(
        {
            "match": crawl.get_distinct_matches(site_crawl.rows()),
            "performance": performances,
        }
    )


def mirror_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer results from all pages for opponents who have no page of their own."""
    return crawl.infer_opponent_results(read_stored_site(spark, data_dir).rows())


def route_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity key type (URL or name) and value for each row's opponent."""
    rows = crawl.with_opponent_identity(read_stored_site(spark, data_dir).rows())
    return rows.select("url", "row_idx", *IDENTITY_COLUMNS)


def pick_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each URL or name to an id in the live athlete table."""
    return crawl.build_identity_index(read_table(spark, data_dir, "db_athlete"))


def lookup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join linked opponents to the live athlete table by URL."""
    return _lookup_live_opponents(spark, data_dir, "url")


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join unlinked opponents by name to athletes in the live table who have no profile."""
    return _lookup_live_opponents(spark, data_dir, "name")


def anti_join_new_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opponents who appear on the pages but not yet in the live athlete table."""
    opponent_keys = route_linked(spark, data_dir).select(*IDENTITY_COLUMNS).distinct()
    return crawl.find_unknown_identities(
        opponent_keys, read_table(spark, data_dir, "db_athlete")
    )


def filter_profiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes who have a profile page and are therefore eligible for reports."""
    return filter_profiled_athletes(read_table(spark, data_dir, "db_athlete"))


def filter_finish_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that the reports count as finishes."""
    return read_table(spark, data_dir, "db_match").filter(is_finish())
