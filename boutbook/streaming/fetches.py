"""Streaming jobs that consume the fetch log while a crawl is running."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boutbook.functions.results import results_agree
from boutbook.operators.casting import cast_matches
from boutbook.operators.extraction import (
    SiteConfig,
    match_rows,
    page_records,
    extract_roster_entries,
)
from boutbook.operators.pages import get_latest_pages
from boutbook.operators.skew import skew_join, repartition_small_scan
from boutbook.schemas import MATCH_FIELDS
from boutbook.sources.scratch import materialize
from boutbook.sources.store import TableStore, Version
from boutbook.streaming.job import IncrementalJob
from boutbook.streaming.ledger import MICROS_PER_DAY, deduplicate_against_ledger
from boutbook.tables import union_all


class _PageJob(IncrementalJob):
    source = "athlete_pages"

    def __init__(self, store: TableStore, site: SiteConfig = SiteConfig()):
        super().__init__(store)
        self.site = site

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Extract match rows from every fetch that has HTML, not just the latest per URL."""
        pages_df = batch_df.filter("html IS NOT NULL").select(
            "fetch_id", "url", "fetched_at", "html"
        )
        return match_rows(repartition_small_scan(pages_df), self.site)


def _get_latest_per_url(rows: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct(*rows.drop("url").columns), F.struct("fetched_at", "fetch_id")
    )
    return rows.groupBy("url").agg(latest.alias("newest")).select("url", "newest.*")


class PageRecords(_PageJob):
    """Maintain match, win and loss counts from the latest page of each profile."""

    result = "page_records"
    merges = {result: _get_latest_per_url}

    def changes(self, batch_df: DataFrame, version: Version) -> dict[str, DataFrame]:
        pages_df = get_latest_pages(
            batch_df.filter("html IS NOT NULL"), ("fetched_at", "fetch_id", "html")
        )
        counts_df = (
            page_records(pages_df, self.site)
            .groupBy("url", "fetched_at", "fetch_id")
            .agg(
                F.expr("count(row_idx) - count(error) AS total_matches"),
                F.expr("count_if(result = 'W') AS wins"),
                F.expr("count_if(result = 'L') AS losses"),
                F.expr("count(error) AS bad_rows"),
            )
        )
        return {self.result: counts_df}

    def table(self) -> DataFrame:
        return super().table().drop("fetched_at")


def _get_latest_per_match(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen")
    )


class LatestMatches(_PageJob):
    """Maintain the latest record for each match ID. Invalid rows go to ``quarantine``."""

    result = "match"
    merges = {result: _get_latest_per_match, "quarantine": lambda rows: rows.distinct()}

    def changes(self, batch_df: DataFrame, version: Version) -> dict[str, DataFrame]:
        raw_df = self.rows_of(batch_df).withColumnsRenamed(
            {"match_id": "id", "error": "malformed"}
        )
        typed_df = cast_matches(raw_df).withColumn(
            "reason", F.coalesce("malformed", "error")
        )
        matches_df = materialize(
            typed_df.drop("opponent_name", "opponent_url", "result")
        )
        valid_df = matches_df.filter("reason IS NULL").selectExpr(
            "id",
            f"struct(fetched_at, fetch_id, row_idx, {', '.join(MATCH_FIELDS)}) AS latest",
            "fetched_at AS first_seen",
        )
        invalid_df = matches_df.filter("reason IS NOT NULL").select(
            "fetch_id", "url", "row_idx", "id_text", "year_text", "reason"
        )
        return {
            self.result: _get_latest_per_match(valid_df),
            "quarantine": invalid_df.distinct(),
        }

    def table(self) -> DataFrame:
        value_cols = (f"latest.{field}" for field in MATCH_FIELDS)
        timestamp_cols = ("first_seen", "latest.fetched_at AS last_seen")
        return super().table().selectExpr("id", *value_cols, *timestamp_cols)


def _aggregate_url_states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("url").agg(
        F.expr("count_if(on_roster) > 0 AS on_roster"),
        F.expr("min(first_linked_at) AS first_linked_at"),
        F.expr("coalesce(sum(failed_fetches), 0) AS failed_fetches"),
        F.expr("count_if(done) > 0 AS done"),
    )


class CrawlQueue(_PageJob):
    """Track roster URLs and linked URLs that have not been fetched successfully yet.

    Completed URLs stay in the stored table, marked ``done``, so later links cannot requeue them.
    """

    result = "queue"
    merges = {result: _aggregate_url_states}
    ledgers = ("failures",)

    def __init__(
        self,
        store: TableStore,
        roster_pages: DataFrame,
        site: SiteConfig = SiteConfig(),
    ):
        super().__init__(store, site)
        self.roster_pages = roster_pages

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        version = self.store.current()
        if not version.exists:
            roster_df = extract_roster_entries(self.roster_pages, self.site).filter(
                "error IS NULL"
            )
            seeds_df = roster_df.selectExpr(
                "url",
                "true AS on_roster",
                "timestamp(NULL) AS first_linked_at",
                "0L AS failed_fetches",
                "false AS done",
            )
            self.commit(version, -1, {self.result: seeds_df.distinct()})
        return super().start(stream_df, interval)

    def changes(self, batch_df: DataFrame, version: Version) -> dict[str, DataFrame]:
        failed_df = (
            batch_df.filter("html IS NULL")
            .select("fetch_id", "url", "fetched_at")
            .distinct()
        )
        new_failures_df, _ = deduplicate_against_ledger(
            failed_df, ["fetch_id"], version, "failures"
        )
        links_df = self.rows_of(batch_df).filter("opponent_url IS NOT NULL")
        updates = [
            links_df.selectExpr("opponent_url AS url", "fetched_at AS first_linked_at"),
            new_failures_df.selectExpr("url", "1L AS failed_fetches"),
            batch_df.selectExpr(
                "url", "false AS on_roster", "html IS NOT NULL AS done"
            ),
        ]
        return {
            self.result: _aggregate_url_states(union_all(updates)),
            "failures": new_failures_df,
        }

    def table(self) -> DataFrame:
        is_pending = "NOT done AND (on_roster OR first_linked_at IS NOT NULL)"
        return super().table().filter(is_pending).drop("done")


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    sums = (F.sum(metric).alias(metric) for metric in rows.drop("hour_start").columns)
    return rows.groupBy("hour_start").agg(*sums)


class FetchHealth(IncrementalJob):
    """Aggregate fetches, failures and bytes per UTC hour, counting each fetch once."""

    source = "athlete_pages"
    result = "hourly"
    merges = {result: _aggregate_by_hour}
    ledgers = ("counted",)

    def changes(self, batch_df: DataFrame, version: Version) -> dict[str, DataFrame]:
        fetches_df = batch_df.selectExpr(
            "fetch_id", "fetched_at", "status", "octet_length(html) AS size"
        )
        new_df, _ = deduplicate_against_ledger(
            fetches_df.distinct(), ["fetch_id"], version, "counted"
        )
        metrics_df = new_df.select(
            F.window("fetched_at", "1 hour").start.alias("hour_start"),
            F.expr("1 AS fetches"),
            F.expr("int(size IS NULL) AS unreadable"),
            F.expr("IF(status >= 400, 1, 0) AS http_errors"),
            F.expr("coalesce(size, 0) AS html_bytes"),
        )
        return {
            self.result: _aggregate_by_hour(metrics_df),
            "counted": new_df.select("fetch_id", "day"),
        }


def _join_reciprocal_observations(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join observations from the lower URL in ``left_df`` to their reciprocals in ``right_df``."""
    side_a_df = left_df.filter("url < opponent_url").selectExpr(
        "match_id",
        "url AS a_url",
        "opponent_url AS b_url",
        "explode(sequence(day - 1, day + 1)) AS day",
        "struct(fetch_id, fetched_at, result) AS a",
    )
    side_b_df = right_df.filter("url > opponent_url").selectExpr(
        "match_id",
        "opponent_url AS a_url",
        "url AS b_url",
        "day",
        "struct(fetch_id, fetched_at, result) AS b",
    )
    return (
        skew_join(side_a_df, side_b_df, ["match_id", "a_url", "b_url", "day"])
        .filter(
            f"abs(unix_micros(a.fetched_at) - unix_micros(b.fetched_at)) <= {MICROS_PER_DAY}"
        )
        .select(
            "match_id",
            F.expr("a.fetch_id AS a_fetch_id"),
            F.expr("b.fetch_id AS b_fetch_id"),
            "a_url",
            "b_url",
            F.expr("greatest(a.fetched_at, b.fetched_at) AS confirmed_at"),
            results_agree("a.result", "b.result").alias("consistent"),
        )
    )


class MatchConfirmations(_PageJob):
    """Find pairs of fetches, at most a day apart, in which both opponents list the same match."""

    result = "confirmations"
    merges = {result: lambda rows: rows}
    ledgers = ("sightings",)

    def changes(self, batch_df: DataFrame, version: Version) -> dict[str, DataFrame]:
        key_cols = ["fetch_id", "match_id", "opponent_url"]
        observations_df = (
            self.rows_of(batch_df)
            .filter("opponent_url <> url")
            .groupBy(*key_cols, "url", "fetched_at")
            .agg(F.min_by("result", "row_idx").alias("result"))
        )
        new_df, existing_df = deduplicate_against_ledger(
            observations_df, key_cols, version, "sightings", margin_days=1
        )
        pairs = [
            _join_reciprocal_observations(new_df, new_df.unionByName(existing_df)),
            _join_reciprocal_observations(existing_df, new_df),
        ]
        return {self.result: union_all(pairs), "sightings": new_df}
