"""Entity resolution for athletes across tables that use different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import (
    IDENTITY_COLUMNS,
    has_profile,
    build_identity_columns,
)
from boutbook.operators.numbering import number_sorted_rows
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize_with_metrics


def select_canonical_athletes(athletes: DataFrame, alias: str) -> DataFrame:
    """Return one row per identity, with its canonical ``id``, ``name`` and ``nickname`` as a struct.
    Select the highest id, breaking ties by the smallest name and nickname."""
    sort_key = F.expr("struct(~id, name, nickname IS NULL, nickname)")
    return (
        athletes.filter("id IS NOT NULL AND name IS NOT NULL")
        .withColumns(build_identity_columns())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min_by(F.struct("id", "name", "nickname"), sort_key).alias(alias))
    )


def build_crosswalk(old: DataFrame, new: DataFrame) -> DataFrame:
    """Map each identity to its id and name in two crawls, with its change status."""
    joined = select_canonical_athletes(old, "old").join(
        select_canonical_athletes(new, "new"), list(IDENTITY_COLUMNS), "full"
    )
    return joined.selectExpr(
        *IDENTITY_COLUMNS,
        "old.id AS old_id",
        "new.id AS new_id",
        "old.name AS old_name",
        "new.name AS new_name",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old.name <> new.name THEN 'renamed' ELSE 'kept' END AS status""",
    )


def merge_athletes(live: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a crawl's athletes into ``live``. Existing ids are kept; new athletes get the next ids.

    ``snapshot_id`` is the athlete's id in the crawl, and ``outcome`` is the row's merge result.
    """
    identity_index = (
        live.withColumns(build_identity_columns())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.max("id").alias("id"))
    )
    joined, metrics = materialize_with_metrics(
        identity_index.join(
            select_canonical_athletes(incoming, "new"), list(IDENTITY_COLUMNS), "full"
        ),
        greatest=F.expr("coalesce(max(id), 0)"),
    )
    updates = joined.filter("id IS NOT NULL AND new IS NOT NULL").select("id", "new")
    existing = live.join(updates, "id", "left").selectExpr(
        "id",
        "coalesce(new.name, name) AS name",
        "IF(new IS NULL, nickname, new.nickname) AS nickname",
        "url",
        "new.id AS snapshot_id",
        """CASE WHEN new IS NULL THEN 'unmatched'
                WHEN new.name = name AND new.nickname <=> nickname THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
    inserts = joined.filter("id IS NULL").selectExpr(
        "new.name",
        "new.nickname",
        "IF(key_kind = 'url', key_value, '') AS url",
        "new.id AS snapshot_id",
        "'inserted' AS outcome",
    )
    sort_cols = ["snapshot_id", "url", "name"]
    return existing.unionByName(
        number_sorted_rows(inserts, sort_cols, "id", metrics["greatest"] + 1)
    )


def with_live_ids(
    performance: DataFrame, crawled: DataFrame, live: DataFrame
) -> DataFrame:
    """Remap each ``athlete_id`` from a crawl to the live id with the same identity."""
    identity_index = (
        live.withColumns(build_identity_columns())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.max("id").alias("live_id"))
    )
    id_mapping = skew_join(
        crawled.withColumns(build_identity_columns()), identity_index, IDENTITY_COLUMNS
    )
    joined = skew_join(
        performance, id_mapping.selectExpr("id AS athlete_id", "live_id"), "athlete_id"
    )
    return joined.withColumn("athlete_id", F.col("live_id")).drop("live_id")


def find_duplicate_profiles(athlete: DataFrame) -> DataFrame:
    """Map each duplicate's ``removed_id`` to ``surviving_id``, the highest id with the same url."""
    profiles = athlete.filter(has_profile()).select("url", "id")
    duplicate_urls = (
        profiles.groupBy("url")
        .agg(F.max("id").alias("surviving_id"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    duplicates = skew_join(profiles, duplicate_urls, "url").filter("id <> surviving_id")
    return duplicates.selectExpr("id AS removed_id", "surviving_id")
