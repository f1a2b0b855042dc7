"""Extract job: crawl the stored pages, starting from the roster, and write the three tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from boutbook.concurrency import run_concurrently
from boutbook.operators.crawl import (
    CrawlResult,
    crawl_athletes,
    crawl_within_cap,
    get_first_mentions,
    find_reachable_urls,
    site_tables,
)
from boutbook.operators.extraction import (
    SiteConfig,
    page_records,
    extract_roster_entries,
    filter_valid_rows,
)
from boutbook.operators.guards import require_no_errors
from boutbook.operators.page_audits import find_malformed_rows
from boutbook.operators.pages import FETCH_HASH, get_latest_pages
from boutbook.plans.parsed_pages import parse_changed_pages
from boutbook.sources.csv_tables import write_csv_tables
from boutbook.sources.page_shelf import PageShelf
from boutbook.sources.snapshots import (
    RETAINED_PAGES_DIR,
    ParquetSnapshots,
    SnapshotFolder,
    resolve_snapshot_name,
)
from boutbook.sources.store import StoredTable, TableStore, Version
from boutbook.tables import Tables, union_all

# Maximum number of athletes whose pages are read: a constant, or a function of the roster size.
CrawlLimit = int | Callable[[int], int]


@dataclass(frozen=True)
class StoredSite:
    """The downloader's output: the roster pages and the log of profile fetches."""

    roster_pages: DataFrame
    fetches: DataFrame
    layout: SiteConfig = SiteConfig()

    def pages(self) -> DataFrame:
        """Return the latest page for each URL that has one."""
        return get_latest_pages(self.fetches.filter("html IS NOT NULL"))

    def records(self) -> DataFrame:
        return page_records(self.pages(), self.layout)

    def rows(self) -> DataFrame:
        return filter_valid_rows(self.records())

    def fingerprint(self) -> str:
        """Return a fingerprint of the layout, the roster and the set of fetches."""
        roster_hashes = self.roster_pages.selectExpr(
            "xxhash64(page_no, html) AS hashed"
        )
        hashes = roster_hashes.union(self.fetches.selectExpr(FETCH_HASH))
        return f"{self.layout} {hashes.selectExpr('sum(hashed)').first()[0]}"


class SiteCrawl:
    """A resumable crawl of a stored site that saves its progress to a folder.

    Pages are preprocessed first, then each completed link traversal step is persisted. Restarting
    with the same folder resumes from the last completed step, unless the site has changed.

    Preprocessed pages are cached in the ``kept`` directory for later crawls. A full crawl parses
    only the pages that changed since the previous one. A capped crawl stores the pages for lookup
    by URL if the log has changed; each step then loads and parses only the pages it needs.
    """

    def __init__(
        self,
        site: StoredSite,
        folder: str,
        cap: CrawlLimit | None = None,
        kept: str | None = None,
    ):
        self._site = site
        self._budget = cap
        self._spark = site.fetches.sparkSession
        self._folder = folder if cap is None else f"{folder}/capped"
        self._kept = kept or f"{folder}/{RETAINED_PAGES_DIR}"

    def _prepare_pages(self) -> dict[str, StoredTable]:
        if self._budget is None:
            store = TableStore(self._spark, f"{self._kept}/parsed")
            return parse_changed_pages(
                self._site.fetches, store, self._site.layout
            ).stored
        store = TableStore(self._spark, f"{self._kept}/shelved")
        return {"pages": PageShelf.stock(self._site.fetches, store).table}

    @cached_property
    def _prepared(self) -> Version:
        store = TableStore(self._spark, f"{self._folder}/prepared")
        site = self._site
        version = store.current()
        if version.exists and version.notes["site"] == site.fingerprint():
            return version

        def write_roster() -> StoredTable:
            return store.write(
                "roster", extract_roster_entries(site.roster_pages, site.layout)
            )

        actions = {
            "site": site.fingerprint,
            "roster": write_roster,
            "pages": self._prepare_pages,
        }
        results = run_concurrently(self._spark, actions)
        tables = {"roster": results["roster"], **results["pages"]}
        return store.publish(tables, {"site": results["site"]}, after=version)

    @cached_property
    def _cap(self) -> int | None:
        return (
            self._budget(self.roster.count())
            if callable(self._budget)
            else self._budget
        )

    @cached_property
    def _shelf(self) -> PageShelf:
        return PageShelf(self._prepared)

    def _store(self, name: str) -> TableStore:
        name = name if self._cap is None else f"{name}-within-{self._cap}"
        return TableStore(self._spark, f"{self._folder}/{name}-{self._prepared.number}")

    @property
    def roster(self) -> DataFrame:
        return self._prepared.read("roster").filter("error IS NULL")

    def _parse_level(self, pages: DataFrame, level: int) -> DataFrame:
        """Parse one level of a capped crawl, persist its records and return the mentions in them."""
        store = self._store("pages")
        name = f"level-{level}"
        version = store.current()
        if name not in version.stored:
            html_pages = self._shelf.pages(pages.selectExpr("page AS url")).select(
                "url", "html"
            )
            version = store.amend(
                version, {name: page_records(html_pages, self._site.layout)}
            )
        return get_first_mentions(filter_valid_rows(version.read(name)))

    def records(self) -> DataFrame:
        """Return the stored ``page_records`` for all pages or, if capped, for those read so far."""
        if self._cap is None:
            return self._prepared.read("records")
        levels = self._store("pages").current()
        return union_all(
            [self._site.records().limit(0), *map(levels.read, levels.stored)]
        )

    def rows(self) -> DataFrame:
        return filter_valid_rows(self.records())

    def urls(self, max_rounds: int | None = None) -> DataFrame:
        """Return every URL reachable by an uncapped crawl, with its ``crawl_round``."""
        mentions = self._prepared.read("mentions")
        return find_reachable_urls(
            self.roster, mentions, self._store("urls"), max_rounds
        )

    def athletes(self) -> CrawlResult:
        state_store = self._store("athletes")
        if self._cap is None:
            return crawl_athletes(
                self.roster, self._prepared.read("mentions"), state_store
            )
        page_capacity = self._shelf.capacity
        return crawl_within_cap(
            self.roster, self._parse_level, state_store, self._cap, page_capacity
        )

    def extract(self, strict: bool = False) -> tuple[Tables, DataFrame]:
        """Return the three tables and the malformed rows from the roster and the crawled pages.

        A malformed roster row has no URL, and its position is the id it would have been assigned.
        """
        crawl = self.athletes()
        records = self.records()
        roster = self._prepared.read("roster").withColumnRenamed("id", "row_idx")
        crawled_rows = union_all([roster, crawl.read(records)]).select(
            "url", "row_idx", "error"
        )
        if strict:
            require_no_errors(crawled_rows)
        return site_tables(crawl, filter_valid_rows(records)), find_malformed_rows(
            crawled_rows
        )


def extract_snapshot(
    site: StoredSite,
    snapshots: SnapshotFolder,
    name: str | None = None,
    cap: CrawlLimit | None = None,
    run_date: date | None = None,
    strict: bool = False,
) -> str:
    """Write the site's tables and ``quarantine`` as a Parquet snapshot, and return its name.

    Extracts to the same snapshot folder share preprocessed pages and must not run concurrently.
    """
    name = resolve_snapshot_name(name, run_date)
    cache_dir = f"{snapshots.root}/{RETAINED_PAGES_DIR}"
    crawl = SiteCrawl(site, snapshots.store(name).progress_folder(), cap, cache_dir)
    tables, quarantine = crawl.extract(strict)
    snapshots.write(name, tables, {"quarantine": quarantine})
    return name


def extract_plain(
    site: StoredSite,
    snapshots: ParquetSnapshots | None = None,
    name: str | None = None,
    csv_folder: str | None = None,
    cap: CrawlLimit | None = None,
    strict: bool = False,
) -> None:
    """Run a crawl and write its output to fixed paths as a plain Parquet snapshot, CSV, or both.

    Malformed rows are written to ``quarantine.parquet`` in each destination. Crawl progress is
    saved under ``_progress`` in the first destination.
    """
    spark = site.fetches.sparkSession
    name = resolve_snapshot_name(name)
    output_dir = snapshots.folder(name) if snapshots else csv_folder
    if output_dir is None:
        raise ValueError("name a snapshot folder, a CSV folder or both")
    progress_store = TableStore(spark, f"{output_dir}/_progress")
    cache_dir = f"{snapshots.root if snapshots else csv_folder}/{RETAINED_PAGES_DIR}"
    tables, quarantine = SiteCrawl(
        site, progress_store.progress_folder(), cap, cache_dir
    ).extract(strict)
    if snapshots:
        snapshots.write(name, tables, {"quarantine": quarantine})
        tables = snapshots.read(name)
    if csv_folder is not None:
        write_csv_tables(
            spark, csv_folder, tables.by_name(), {"quarantine": quarantine}
        )
    progress_store.publish({})
