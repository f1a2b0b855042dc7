"""Integrity checks for the constraints that a database would enforce.

``scope_cols`` lists the columns that identify a snapshot when several are checked at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from boutbook.operators.casting import cast_matches, cast_performances
from boutbook.operators.skew import skew_join
from boutbook.schemas import MATCH_FIELDS
from boutbook.tables import TABLE_NAMES, Tables, union_all

VIOLATION_TYPES = (
    "bad_casts",
    "null_ids",
    "duplicate_ids",
    "null_names",
    "dangling_references",
)


def _select_parent_keys(snapshot: Tables, scope_cols: Sequence[str]) -> DataFrame:
    """Return one narrow primary key row per athlete and per match."""
    athletes = snapshot.athlete.selectExpr(
        *scope_cols, "'athlete' AS parent", "id", "name IS NULL AS null_name"
    )
    matches = cast_matches(snapshot.match).selectExpr(
        *scope_cols, "'match' AS parent", "id", "error"
    )
    return union_all([athletes, matches])


def _select_foreign_keys(snapshot: Tables, scope_cols: Sequence[str]) -> DataFrame:
    """Return two rows per performance: each referenced ``id``, with its raw text as ``written``."""
    athlete_refs = snapshot.performance.selectExpr(
        *scope_cols,
        "'athlete' AS parent",
        "athlete_id AS id",
        "string(athlete_id) AS written",
    )
    match_refs = cast_performances(snapshot.performance).selectExpr(
        *scope_cols,
        "'match' AS parent",
        "match_id AS id",
        "match_id_text AS written",
        "error",
    )
    return union_all([athlete_refs, match_refs])


def find_key_violations(snapshot: Tables, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Find null ids, duplicate ids and null names, with the number of affected rows."""
    invalid_keys = (
        _select_parent_keys(snapshot, scope_cols)
        .groupBy(*scope_cols, "parent", "id")
        .agg(F.count("*").alias("holders"), F.count_if("null_name").alias("nameless"))
        .filter("id IS NULL OR holders > 1 OR nameless > 0")
    )
    violations = invalid_keys.selectExpr(
        "*",
        """stack(3, 'null_id', IF(id IS NULL, holders, 0),
                    'duplicate_id', IF(id IS NOT NULL AND holders > 1, holders, 0),
                    'null_name', nameless) AS (violation, row_count)""",
    )
    return violations.filter("row_count > 0").selectExpr(
        *scope_cols, "parent AS table_name", "violation", "id", "row_count"
    )


def find_dangling_references(
    snapshot: Tables, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Find athlete and match ids that are referenced by performances but do not exist."""
    key_cols = ["id", "parent", *scope_cols]
    foreign_keys = (
        _select_foreign_keys(snapshot, scope_cols)
        .filter("written IS NOT NULL")
        .groupBy(*key_cols, "written")
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys = _select_parent_keys(snapshot, scope_cols).select(*key_cols).distinct()
    return skew_join(foreign_keys, parent_keys, key_cols, "left_anti").selectExpr(
        *scope_cols, "parent", "written AS missing_id", "row_count"
    )


def count_violations(snapshot: Tables, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per snapshot with ``<table>_rows`` and counts for all ``VIOLATION_TYPES``.

    ``most_sides`` is the maximum number of performances per match id, including the null id.

    Parent and foreign keys are grouped by id in a single shuffle, which is enough to accept or
    reject a load. Use ``find_key_violations`` and ``find_dangling_references`` to locate violations.
    """
    all_keys = union_all(
        [
            _select_parent_keys(snapshot, scope_cols).withColumn(
                "is_parent", F.lit(True)
            ),
            _select_foreign_keys(snapshot, scope_cols).withColumn(
                "is_parent", F.lit(False)
            ),
        ]
    )
    key_counts = all_keys.groupBy(
        *scope_cols, F.expr("parent = 'match' AS of_match"), "id"
    ).agg(
        F.expr("count_if(is_parent) AS holders"),
        F.expr("count_if(NOT is_parent) AS referrers"),
        F.expr("count(error) AS uncastable"),
        F.expr("count_if(null_name) AS nameless"),
    )
    totals = {
        "athlete_rows": "sum(holders) FILTER (WHERE NOT of_match)",
        "match_rows": "sum(holders) FILTER (WHERE of_match)",
        "performance_rows": "sum(referrers) FILTER (WHERE of_match)",
        "most_sides": "max(referrers) FILTER (WHERE of_match)",
        "bad_casts": "sum(uncastable)",
        "null_ids": "sum(holders) FILTER (WHERE id IS NULL)",
        "duplicate_ids": "sum(holders) FILTER (WHERE id IS NOT NULL AND holders > 1)",
        "null_names": "sum(nameless)",
        "dangling_references": "sum(referrers) FILTER (WHERE id IS NOT NULL AND holders = 0)",
    }
    return key_counts.groupBy(*scope_cols).agg(
        *(F.expr(f"coalesce({total}, 0) AS {name}") for name, total in totals.items())
    )


def get_rejection_reasons(counts: Row) -> dict[str, int]:
    """Return the rejection reasons for a ``count_violations`` row; empty if it is loadable as is."""
    empty_tables = {
        f"empty_{name}_table": 1 for name in TABLE_NAMES if not counts[f"{name}_rows"]
    }
    return empty_tables | {
        violation: counts[violation]
        for violation in VIOLATION_TYPES
        if counts[violation]
    }


def catalog_snapshots(archive: Tables, notices: DataFrame) -> DataFrame:
    """List every named snapshot with its row counts, finish time and validation status."""
    finish_times = notices.groupBy("snapshot").agg(
        F.max("finished_at").alias("finished_at")
    )
    row_count_cols = [f"{name}_rows" for name in TABLE_NAMES]
    status = f"""CASE WHEN finished_at IS NULL THEN 'unfinished'
                      WHEN least({", ".join(row_count_cols)}) = 0 THEN 'incomplete'
                      WHEN bad_casts > 0 THEN 'bad_types'
                      WHEN null_ids + duplicate_ids + null_names > 0 THEN 'bad_keys'
                      WHEN dangling_references > 0 THEN 'bad_references'
                      ELSE 'loadable' END AS status"""
    return (
        count_violations(archive, ["snapshot"])
        .join(finish_times, "snapshot", "full")
        .filter("snapshot <> ''")
        .fillna(0, row_count_cols)
        .selectExpr("snapshot", *row_count_cols, "finished_at", status)
    )


def find_invalid_pairings(match: DataFrame, performance: DataFrame) -> DataFrame:
    """Find live matches that do not have exactly two athletes with opposite results."""
    match_stats = performance.groupBy("match_id").agg(
        F.expr("count(*) AS sides"),
        F.expr("count_if(result = 'W') AS wins"),
        F.expr("count_if(result = 'L') AS losses"),
        F.expr("count_if(result = 'D') AS draws"),
        F.expr("count(athlete_id) AS named"),
        F.expr("min(athlete_id) = max(athlete_id) AS alone"),
    )
    problem = """CASE WHEN sides = 0 THEN 'no_sides'
                      WHEN sides = 1 THEN 'one_side'
                      WHEN sides > 2 THEN 'extra_sides'
                      WHEN named < 2 THEN 'null_athlete'
                      WHEN alone THEN 'same_athlete'
                      WHEN NOT (wins = 1 AND losses = 1 OR draws = 2) THEN 'bad_results'
                 END AS problem"""
    return (
        match.selectExpr("id AS match_id")
        .join(match_stats, "match_id", "left")
        .fillna(0, ["sides", "wins", "losses"])
        .selectExpr("match_id", "sides", "wins", "losses", problem)
        .filter("problem IS NOT NULL")
    )


def find_conflicting_fields(
    match: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Find fields that differ between a match's rows in a snapshot, with the most frequent value."""
    key_cols = ["id", *scope_cols]
    typed = (
        cast_matches(match)
        .filter("id IS NOT NULL")
        .select(*key_cols, "year_text", *MATCH_FIELDS[1:])
    )
    duplicate_keys = typed.groupBy(*key_cols).count().filter("count > 1")
    value_counts = (
        skew_join(typed, duplicate_keys, key_cols, "left_semi")
        .withColumnRenamed("year_text", "year")
        .unpivot(key_cols, list(MATCH_FIELDS), "field", "value")
        .groupBy(*key_cols, "field", "value")
        .count()
    )
    return (
        value_counts.groupBy(*scope_cols, "id", "field")
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("min_by(value, struct(-count, value IS NULL, value)) AS top_value"),
            F.expr("max(count) AS top_rows"),
        )
        .filter("variants > 1")
    )
