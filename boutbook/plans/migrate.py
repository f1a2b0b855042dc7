"""Migrate stored tables between schema versions.

0. No tables.
1. ``athlete``, ``url``, ``match`` and ``performance``.
2. Adds ``match.stage``.
3. Adds ``match.weight``.
4. Denormalizes the ``url`` table into ``athlete.url``.

Each step is published with its schema version, so a restart resumes from the last completed step.
A step rewrites only the tables whose values change.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.errors import MigrationConflictError
from boutbook.operators.numbering import number_rows
from boutbook.operators.skew import skew_join
from boutbook.schemas import LIVE_SCHEMAS, parse_column_types
from boutbook.sources.store import StoredTable, TableStore, Version

LATEST_SCHEMA_VERSION = 4

V1_SCHEMAS = {
    "athlete": "id bigint, name string, nickname string",
    "url": "id bigint, url string, athlete_id bigint",
    "match": "id bigint, year int, competition string, method string",
    "performance": LIVE_SCHEMAS["performance"],
}

TableContents = dict[str, DataFrame | StoredTable]


def get_schema_version(version: Version) -> int:
    """Return the schema version of the published tables. Loads always write the latest schema."""
    return version.notes.get(
        "schema_version", LATEST_SCHEMA_VERSION if version.stored else 0
    )


def first_tables(version: Version, rows: Mapping[str, DataFrame]) -> TableContents:
    """Build the version 1 tables, cast to their schemas. Tables missing from ``rows`` are empty."""

    def build_table(name: str, column_types: dict[str, str]) -> DataFrame:
        empty_df = version.spark.range(0).withColumns(
            dict.fromkeys(column_types, F.lit(None))
        )
        casts = (
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
        return rows.get(name, empty_df).selectExpr(*casts)

    return {
        name: build_table(name, parse_column_types(schema))
        for name, schema in V1_SCHEMAS.items()
    }


def _add_match_column(column: str, version: Version) -> TableContents:
    """Add a column to ``match``. Metadata-only, since missing Parquet columns are read as null."""
    match = version.stored["match"]
    return version.stored | {
        "match": replace(match, schema=f"{match.schema}, {column} string")
    }


def _drop_match_column(column: str, version: Version) -> TableContents:
    """Drop a ``match`` column, rewriting the files so re-adding it cannot restore old values."""
    return version.stored | {"match": version.read("match").drop(column)}


def denormalize_urls(athlete: DataFrame, url: DataFrame) -> DataFrame:
    """Add a ``url`` column to the athletes, null unless the athlete has exactly one url row."""
    athlete_urls = url.groupBy(F.col("athlete_id").alias("id")).agg(
        F.expr("IF(count(*) = 1, max(url), NULL) AS url")
    )
    return athlete.join(athlete_urls, "id", "left")


def find_conflicting_urls(athlete: DataFrame, url: DataFrame) -> DataFrame:
    """Return the url rows of athletes who have more than one."""
    duplicate_ids = url.groupBy("athlete_id").count().filter("count > 1")
    conflict_ids = duplicate_ids.join(
        athlete.selectExpr("id AS athlete_id"), "athlete_id", "left_semi"
    )
    return skew_join(url, conflict_ids, "athlete_id", "left_semi")


def build_url_table(athlete: DataFrame) -> DataFrame:
    """Build the ``url`` table with one row per athlete."""
    urls = number_rows(athlete.selectExpr("url", "id AS athlete_id"), "id")
    return urls.select(*parse_column_types(V1_SCHEMAS["url"]))


def _merge_url_table(strict: bool, version: Version) -> TableContents:
    athlete = version.read("athlete")
    url = version.read("url")
    conflicts = find_conflicting_urls(athlete, url)
    if strict and (conflict := conflicts.first()):
        raise MigrationConflictError(
            f"athlete {conflict.athlete_id} has several url rows"
        )
    tables = {name: table for name, table in version.stored.items() if name != "url"}
    return tables | {
        "athlete": denormalize_urls(athlete, url),
        "url_conflicts": conflicts,
    }


def _split_url_table(version: Version) -> TableContents:
    athlete = version.read("athlete")
    tables = {
        name: table for name, table in version.stored.items() if name != "url_conflicts"
    }
    return tables | {"athlete": athlete.drop("url"), "url": build_url_table(athlete)}


def migrate(
    store: TableStore,
    target: int = LATEST_SCHEMA_VERSION,
    strict: bool = False,
    initial_rows: Mapping[str, DataFrame] | None = None,
) -> Version:
    """Upgrade or downgrade the store's tables to the target schema version, one step at a time.

    ``initial_rows`` seeds the version 1 tables when they are created. Conflicting url rows are
    saved to ``url_conflicts``; in strict mode they raise ``MigrationConflictError`` instead,
    leaving the store at version 3.
    """
    if not 0 <= target <= LATEST_SCHEMA_VERSION:
        raise ValueError(f"schema versions run from 0 to {LATEST_SCHEMA_VERSION}")
    steps: dict[tuple[int, int], Callable[[Version], TableContents]] = {
        (0, 1): partial(first_tables, rows=initial_rows or {}),
        (1, 2): partial(_add_match_column, "stage"),
        (2, 3): partial(_add_match_column, "weight"),
        (3, 4): partial(_merge_url_table, strict),
        (4, 3): _split_url_table,
        (3, 2): partial(_drop_match_column, "weight"),
        (2, 1): partial(_drop_match_column, "stage"),
        (1, 0): lambda version: {},
    }
    version = store.current()
    while (from_version := get_schema_version(version)) != target:
        to_version = from_version + 1 if target > from_version else from_version - 1
        notes = version.notes | {"schema_version": to_version}
        version = store.publish(
            steps[from_version, to_version](version), notes, version
        )
    return version


def drop_tables(store: TableStore) -> Version:
    """Drop all tables by resetting to version 0, skipping the intermediate downgrade rewrites."""
    return store.publish({}, {"schema_version": 0})


def flag_url_conflicts(version: Version) -> DataFrame:
    """Return an upgraded store's athletes, with ``url_conflict`` set if they had multiple urls."""
    conflicts = version.read("url_conflicts").selectExpr(
        "athlete_id AS id", "true AS url_conflict"
    )
    flagged = version.read("athlete").join(conflicts.distinct(), "id", "left")
    return flagged.fillna({"url_conflict": False})


def read_match_versions(spark: SparkSession, root: str) -> DataFrame:
    """Read match files of mixed schema versions using the latest schema, without rewriting them.

    Files are partitioned as ``<root>/schema_version=<n>``. The explicit schema resolves columns by
    name and avoids merging schemas from Parquet footers.
    """
    return spark.read.schema(f"{LIVE_SCHEMAS['match']}, schema_version int").parquet(
        root
    )
