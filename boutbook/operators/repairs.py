"""Deletion and deduplication operations that preserve referential integrity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import IDENTITY_COLUMNS, build_identity_columns
from boutbook.functions.numbers import to_integer
from boutbook.operators.removal import DeletionFilter
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize_all
from boutbook.tables import Tables


def plan_cascading_deletes(
    live_tables: Tables, requests: DataFrame
) -> dict[str, DeletionFilter]:
    """Build a deletion filter per table for the requested ``athlete_id`` and ``match_id`` values.

    As in a database, deleting a nonexistent id is a no-op, and deleting an athlete does not
    cascade to their matches or opponents.
    """

    def find_existing_ids(table_name: str, table: DataFrame) -> DataFrame:
        requested_ids = (
            requests.selectExpr(f"{table_name}_id AS id")
            .filter("id IS NOT NULL")
            .distinct()
        )
        return table.select("id").join(requested_ids, "id", "left_semi")

    athlete_ids, match_ids = materialize_all(
        *map(find_existing_ids, ("athlete", "match"), live_tables)
    )
    return {
        "athlete": DeletionFilter([athlete_ids]),
        "match": DeletionFilter([match_ids]),
        "performance": DeletionFilter(
            [athlete_ids.toDF("athlete_id"), match_ids.toDF("match_id")]
        ),
    }


@dataclass(frozen=True)
class Erasure:
    """Deletion requests as keys that are stable across snapshots: identities and match ids."""

    identities: DataFrame
    match_ids: DataFrame

    @classmethod
    def requested(cls, requests: DataFrame, live_athlete: DataFrame) -> "Erasure":
        athlete_ids = requests.selectExpr("athlete_id AS id").distinct()
        athletes = live_athlete.join(athlete_ids, "id", "left_semi").withColumns(
            build_identity_columns()
        )
        match_ids = requests.selectExpr("match_id AS number").dropna()
        return cls(
            *materialize_all(
                athletes.select(*IDENTITY_COLUMNS).distinct(), match_ids.distinct()
            )
        )

    def removals(self, snapshot: Tables) -> dict[str, DeletionFilter]:
        """Build a deletion filter per snapshot table for the requested athletes and matches."""
        athlete_filter = DeletionFilter([self.identities], build_identity_columns())
        athlete_ids = (
            athlete_filter.hits(snapshot.athlete)
            .selectExpr("id AS athlete_id")
            .distinct()
        )
        return {
            "athlete": athlete_filter,
            "match": DeletionFilter([self.match_ids], {"number": to_integer("id")}),
            "performance": DeletionFilter(
                [athlete_ids, self.match_ids], {"number": to_integer("match_id")}
            ),
        }


def deduplicate_athletes(live_tables: Tables, id_mapping: DataFrame) -> Tables:
    """Remap each ``removed_id`` to its ``surviving_id`` and deduplicate the performances."""
    id_lookup = id_mapping.withColumnRenamed("removed_id", "athlete_id")
    remapped = skew_join(
        live_tables.performance, id_lookup, "athlete_id", "left"
    ).selectExpr(
        "id",
        "coalesce(surviving_id, athlete_id) AS athlete_id",
        "match_id",
        "result",
        # Rows with a null foreign key cannot be confirmed as duplicates, so keep them all.
        "IF(athlete_id IS NULL OR match_id IS NULL, id, NULL) AS kept_apart",
    )
    performance = (
        remapped.groupBy("athlete_id", "match_id", "result", "kept_apart")
        .agg(F.min("id").alias("id"))
        .select(*live_tables.performance.columns)
    )
    athlete = live_tables.athlete.join(
        id_mapping.selectExpr("removed_id AS id"), "id", "left_anti"
    )
    return Tables(athlete, live_tables.match, performance)
