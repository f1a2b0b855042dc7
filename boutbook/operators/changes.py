"""Change detection and upserts for matches and performances. Inputs are typed, one row per id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutbook.operators.numbering import number_rows
from boutbook.operators.skew import skew_join
from boutbook.schemas import MATCH_FIELDS
from boutbook.sources.scratch import materialize
from boutbook.tables import union_all


def _pack_match_values(
    matches: DataFrame, alias: str, *passthrough_cols: str
) -> DataFrame:
    """Pack the match fields into a struct, so that null fields compare as equal."""
    return matches.select("id", F.struct(*MATCH_FIELDS).alias(alias), *passthrough_cols)


def diff_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed matches, listing the fields that changed."""
    field_diffs_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in MATCH_FIELDS
    )
    changes = (
        _pack_match_values(old, "old")
        .join(_pack_match_values(new, "new"), "id", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "id",
            "coalesce(new, old) AS shown",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type""",
            f"IF(old <> new, concat_ws(',', {field_diffs_sql}), NULL) AS changed_fields",
        )
    )
    return changes.select("id", "shown.*", "change_type", "changed_fields")


def merge_matches(stored: DataFrame, incoming: DataFrame, label: str) -> DataFrame:
    """Upsert matches by id, setting ``changed_in`` to ``label`` on new and changed rows."""
    joined = _pack_match_values(stored, "old", "changed_in").join(
        _pack_match_values(incoming, "new"), "id", "full"
    )
    is_unchanged = F.expr("new IS NULL OR new <=> old")
    merged = joined.select(
        "id",
        F.coalesce("new", "old").alias("kept"),
        F.when(is_unchanged, F.col("changed_in")).otherwise(label).alias("changed_in"),
    )
    return merged.select("id", "kept.*", "changed_in")


def merge_performances(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace the stored results of each (athlete, match) pair that appears in ``incoming``.

    A result that the pair already has keeps its lowest id, and new results are numbered after the
    maximum stored id. Pairs absent from ``incoming`` are left unchanged.
    """
    pair_keys = ["athlete_id", "match_id"]
    result_key = F.struct("result").alias("side")
    existing_ids = stored.groupBy(*pair_keys, result_key).agg(F.min("id").alias("id"))
    matched = skew_join(
        incoming.select(*pair_keys, result_key).distinct(),
        existing_ids,
        [*pair_keys, "side"],
        "left",
    )
    matched = materialize(matched.select("id", *pair_keys, "side.result"))
    max_id = stored.agg(F.max("id")).first()[0] or 0
    return union_all(
        [
            skew_join(
                stored, matched.select(*pair_keys).distinct(), pair_keys, "left_anti"
            ),
            matched.filter("id IS NOT NULL"),
            number_rows(matched.filter("id IS NULL"), "id", max_id + 1),
        ]
    )


def build_match_versions(matches: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 match history: one row per run of consecutive snapshots with equal values.

    ``matches`` must contain only these snapshots, with at most one row per match in each, so the
    window partitions stay small. ``valid_to`` is exclusive: the first snapshot after the run.
    """
    snapshot_names = F.lit(list(snapshots))
    step = F.array_position(snapshot_names, F.col("snapshot")).cast("int")
    indexed = _pack_match_values(
        matches.withColumn("step", step), "content", "snapshot", "step"
    )
    history_window = Window.partitionBy("id").orderBy("step")
    forward_window = history_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    current = F.struct("step", "content")
    shifted_prev = F.lag(F.expr("struct(step + 1 AS step, content)")).over(
        history_window
    )
    shifted_next = F.lead(F.expr("struct(step - 1 AS step, content)")).over(
        history_window
    )
    boundary_cols = {
        "opens": ~current.eqNullSafe(shifted_prev),
        "closes": ~current.eqNullSafe(shifted_next),
    }
    last_step = F.min(F.expr("IF(closes, step, NULL)")).over(forward_window)
    version_cols = {
        "version_no": F.count_if("opens").over(history_window).cast("int"),
        "valid_from": F.col("snapshot"),
        "valid_to": F.try_element_at(snapshot_names, last_step + 1),
    }
    versions = (
        indexed.withColumns(boundary_cols).withColumns(version_cols).filter("opens")
    )
    return versions.select("id", "content.*", *version_cols)
