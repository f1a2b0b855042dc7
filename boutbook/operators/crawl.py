"""Traverse opponent links breadth-first from the roster and assign ids to discovered athletes.

``roster`` always holds the error-free roster entries, and ``rows`` the valid match rows. The
traversal itself reads only ``mentions``, a narrow edge table built once from those rows.
"""

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import (
    IDENTITY_COLUMNS,
    has_profile,
    build_identity_columns,
)
from boutbook.functions.results import opposite_result
from boutbook.operators.levels import (
    EdgeTable,
    TraversalProgress,
    expand_levels,
    plan_visited_buckets,
)
from boutbook.operators.numbering import select_top_n, number_sorted_rows
from boutbook.operators.skew import hint_shuffle_join, skew_join
from boutbook.schemas import MATCH_FIELDS
from boutbook.sources.buckets import BucketSpec, estimate_bucket_count
from boutbook.sources.store import TableStore
from boutbook.tables import Tables

# Takes one level's pages and the level number, and returns the mentions on those pages.
MentionSupplier = Callable[[DataFrame, int], DataFrame]

# Interval, in levels, at which each ``trail`` is replaced by its rank to bound its length.
LEVELS_PER_TRAIL = 16
# Estimated new athletes per crawled page, used to size the visited set of a capped crawl.
NEWCOMERS_PER_PAGE = 20


@dataclass(frozen=True)
class CrawlResult:
    """Discovered ``athletes`` with ``found_round``; ``readers`` are those whose page was requested."""

    athletes: DataFrame
    readers: DataFrame

    def read(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the pages that the crawl requested."""
        return skew_join(
            rows,
            hint_shuffle_join(self.readers.select("url").distinct()),
            "url",
            "left_semi",
        )


def get_first_mentions(rows: DataFrame) -> DataFrame:
    """Deduplicate opponents by ``page`` and identity, keeping the first ``row_idx`` and ``name``."""
    first_mention = F.min(
        F.struct("row_idx", F.col("opponent_name").alias("name"))
    ).alias("first")
    # Rows per page are bounded by page size, so one shuffle can both group and partition them.
    by_page = (
        with_opponent_identity(rows)
        .withColumnRenamed("url", "page")
        .repartition("page")
    )
    return (
        by_page.groupBy("page", *IDENTITY_COLUMNS)
        .agg(first_mention)
        .select("page", *IDENTITY_COLUMNS, "first.*")
    )


def find_reachable_urls(
    roster: DataFrame,
    mentions: DataFrame,
    state: TableStore,
    max_rounds: int | None = None,
) -> DataFrame:
    """Return each ``url`` reachable from the roster, with its minimum hops as ``crawl_round``."""

    def expand_frontier(progress: TraversalProgress) -> DataFrame:
        outgoing = edges.leaving(progress.frontier.selectExpr("url AS page"), progress)
        return (
            outgoing.select("url")
            .distinct()
            .withColumn("crawl_round", F.lit(progress.next_level))
        )

    def prune_edges(visited: DataFrame) -> None:
        edges.keep(skew_join(edges.stored, visited, "url", "left_anti"))

    seeds = roster.selectExpr("url", "0 AS crawl_round").distinct()
    profile_links = mentions.filter("key_kind = 'url'").selectExpr(
        "page", "key_value AS url"
    )
    buckets = plan_visited_buckets(["url"], mentions)
    with closing(EdgeTable(profile_links, "page")) as edges:
        return expand_levels(
            state, seeds, buckets, expand_frontier, prune_edges, max_rounds
        )


def with_opponent_identity(rows: DataFrame) -> DataFrame:
    return rows.withColumns(build_identity_columns("opponent_url", "opponent_name"))


def build_identity_index(athletes: DataFrame) -> DataFrame:
    """Map each identity to an athlete ``id``, using the highest when several share a url."""
    return (
        athletes.withColumns(build_identity_columns())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.max("id").alias("id"))
    )


def find_unknown_identities(candidates: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return the candidates whose identity is not in ``athletes``."""
    known_identities = (
        athletes.withColumns(build_identity_columns())
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    return skew_join(
        candidates, hint_shuffle_join(known_identities), IDENTITY_COLUMNS, "left_anti"
    )


def select_crawlable_athletes(athletes: DataFrame) -> DataFrame:
    """Return ``reader_id`` and ``url`` for athletes who have a profile page."""
    return athletes.filter(has_profile()).selectExpr("id AS reader_id", "url")


def _get_frontier_pages(athletes: DataFrame, progress: TraversalProgress) -> DataFrame:
    """Return ``page`` and ``trail`` for frontier athletes who have a profile page."""
    pages = athletes.filter(has_profile()).selectExpr("url AS page", "trail")
    if progress.next_level > 1:
        return pages
    # Only the roster can contain duplicate urls, and only the first affects discovery order.
    return pages.groupBy("page").agg(F.min("trail").alias("trail"))


def _get_first_occurrences(
    sightings: DataFrame, progress: TraversalProgress
) -> DataFrame:
    """Return each identity's first occurrence in the last level's mentions, with its ``trail``.

    ``trail`` is the discovery path: a roster id, then the row index followed on each page. Within a
    level, paths sort in discovery order, so a level need not wait for the previous level's ids.
    """
    first_mentions = sightings.groupBy(*IDENTITY_COLUMNS).agg(
        F.expr("min(struct(trail, row_idx, name)) AS first")
    )
    discovered = first_mentions.selectExpr(
        *IDENTITY_COLUMNS,
        "array_append(first.trail, first.row_idx) AS trail",
        "first.name",
        "'' AS nickname",
        "IF(key_kind = 'url', key_value, '') AS url",
        f"{progress.next_level} AS found_round",
    )
    if progress.next_level % LEVELS_PER_TRAIL:
        return discovered
    ranked = number_sorted_rows(discovered, ["trail"], "rank")
    return ranked.withColumn("trail", F.array("rank")).drop("rank")


def _build_seeds(roster: DataFrame) -> DataFrame:
    """Build level 0 of the traversal from the roster."""
    seed_exprs = ["array(id) AS trail", "name", "nickname", "url", "0 AS found_round"]
    return roster.withColumns(build_identity_columns()).selectExpr(
        *IDENTITY_COLUMNS, *seed_exprs
    )


def _assign_athlete_ids(
    roster: DataFrame, discovered: DataFrame, cap: int | None = None
) -> CrawlResult:
    """Assign ids to new athletes in discovery order, starting after the maximum roster id."""
    id_offset = roster.selectExpr("coalesce(max(id) - count(*), 0)").first()[0]
    numbered = number_sorted_rows(
        discovered, ["found_round", "trail"], "place"
    ).withColumn("id", F.expr(f"IF(found_round = 0, trail[0], place + {id_offset})"))
    within_cap = numbered if cap is None else numbered.filter(f"place <= {cap:d}")
    return CrawlResult(
        numbered.select("id", "name", "nickname", "url", "found_round"),
        select_crawlable_athletes(within_cap),
    )


def crawl_athletes(
    roster: DataFrame, mentions: DataFrame, state: TableStore
) -> CrawlResult:
    """Assign a unique identity and a deterministic id to each athlete reachable from the roster."""

    def expand_frontier(progress: TraversalProgress) -> DataFrame:
        pages = _get_frontier_pages(progress.frontier, progress)
        return _get_first_occurrences(edges.leaving(pages, progress), progress)

    def prune_edges(visited: DataFrame) -> None:
        edges.keep(find_unknown_identities(edges.stored, visited))

    buckets = plan_visited_buckets(IDENTITY_COLUMNS, mentions)
    with closing(EdgeTable(mentions, "page")) as edges:
        return _assign_athlete_ids(
            roster,
            expand_levels(
                state, _build_seeds(roster), buckets, expand_frontier, prune_edges
            ),
        )


def crawl_within_cap(
    roster: DataFrame,
    get_mentions: MentionSupplier,
    state: TableStore,
    cap: int,
    stored_page_count: int,
) -> CrawlResult:
    """Like ``crawl_athletes``, but read only the pages of the first ``cap`` athletes.

    All of their opponents are included. No other page is requested from ``get_mentions``.
    """
    if cap < 0:
        raise ValueError("the cap must not be negative")

    def expand_frontier(progress: TraversalProgress) -> DataFrame:
        frontier = progress.frontier
        level_sizes = progress.level_rows
        if sum(level_sizes) > cap:
            frontier = select_top_n(frontier, ["trail"], cap - sum(level_sizes[:-1]))
        pages = _get_frontier_pages(frontier, progress)
        mentions = get_mentions(pages, progress.next_level - 1)
        return _get_first_occurrences(mentions.join(pages, "page"), progress)

    estimated_rows = roster.count() + min(cap, stored_page_count) * NEWCOMERS_PER_PAGE
    buckets = BucketSpec(
        [*IDENTITY_COLUMNS], estimate_bucket_count(state.spark, estimated_rows)
    )
    return _assign_athlete_ids(
        roster,
        expand_levels(state, _build_seeds(roster), buckets, expand_frontier),
        cap,
    )


def count_opponent_mentions(crawl: CrawlResult, rows: DataFrame) -> DataFrame:
    """Return the athletes with ``sightings``: how often a crawled athlete lists them as opponent."""
    read_counts = crawl.readers.groupBy("url").agg(F.count("*").alias("readings"))
    mention_counts = (
        with_opponent_identity(skew_join(rows, read_counts, "url"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sum("readings").alias("sightings"))
        .join(build_identity_index(crawl.athletes), list(IDENTITY_COLUMNS))
        .select("id", "sightings")
    )
    return crawl.athletes.join(mention_counts, "id", "left").fillna({"sightings": 0})


def get_distinct_matches(rows: DataFrame) -> DataFrame:
    """Return the distinct matches. Conflicting pages produce multiple rows with the same id."""
    return rows.selectExpr("match_id AS id", *MATCH_FIELDS).distinct()


def extract_crawled_performances(
    rows: DataFrame, crawled_athletes: DataFrame
) -> DataFrame:
    """Return each crawled athlete's performances from their own page."""
    results = rows.select("url", "match_id", "result").distinct()
    return skew_join(crawled_athletes, hint_shuffle_join(results), "url").selectExpr(
        "match_id", "reader_id AS athlete_id", "result"
    )


def extract_page_performances(
    rows: DataFrame, crawled_athletes: DataFrame
) -> DataFrame:
    """Return each page owner's performances by ``url``; ``athlete_id`` is null if not crawled."""
    results = rows.select("url", "match_id", "result").distinct()
    return skew_join(results, crawled_athletes, "url", "left").selectExpr(
        "match_id", "url", "reader_id AS athlete_id", "result"
    )


def infer_opponent_results(rows: DataFrame) -> DataFrame:
    """Infer the results of unlinked opponents, by ``name``. Linked ones have their own page."""
    unlinked = rows.filter("opponent_url IS NULL").withColumn(
        "result", opposite_result()
    )
    return unlinked.selectExpr("match_id", "opponent_name AS name", "result").distinct()


def site_tables(crawl: CrawlResult, rows: DataFrame) -> Tables:
    """Build the three snapshot tables from a crawl."""
    crawled_rows = crawl.read(rows)
    unlinked_athletes = crawl.athletes.filter(~has_profile()).selectExpr(
        "name", "id AS athlete_id"
    )
    inferred = skew_join(
        infer_opponent_results(crawled_rows),
        hint_shuffle_join(unlinked_athletes),
        "name",
    ).drop("name")
    return Tables(
        athlete=crawl.athletes.drop("found_round"),
        match=get_distinct_matches(crawled_rows),
        performance=extract_crawled_performances(rows, crawl.readers).unionByName(
            inferred
        ),
    )
