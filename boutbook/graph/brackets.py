"""Tournament brackets, rebuilt by following winners from stage to stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import PLACEHOLDER_NAME
from boutbook.graph.bouts import (
    filter_decided_bouts,
    symmetrize_pairs,
    find_two_sided_matches,
)
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize
from boutbook.tables import Tables

# Knockout stages in playing order; '3RD' is the third-place match.
KNOCKOUT_STAGES = ("R1", "R2", "R3", "R4", "8F", "QF", "SF", "3RD", "F")
# Final placing of a stage's winner or loser, where the stage alone determines it.
WINNER_PLACES = {"F": 1, "3RD": 3}
LOSER_PLACES = {"F": 2, "SF": 3, "3RD": 4, "QF": 5, "8F": 9}

TOURNAMENT_KEY = ("competition", "year", "weight")


def _build_place_expr(place_by_stage: dict[str, int]) -> str:
    cases = " ".join(
        f"WHEN '{stage}' THEN {place}" for stage, place in place_by_stage.items()
    )
    return f"CASE stage {cases} END"


def _get_decided_matches(tables: Tables) -> DataFrame:
    """Return decided matches with ``step`` (stage order) and ``apart`` (exclusion reason, if any)."""
    step = F.array_position(F.lit(list(KNOCKOUT_STAGES)), F.col("stage"))
    has_null_key = " OR ".join(f"{column} IS NULL" for column in TOURNAMENT_KEY)
    exclusion_reason = F.when(F.expr(has_null_key), "no_tournament").when(
        F.nvl(step, F.lit(0)) == 0, "no_knockout"
    )
    matches = filter_decided_bouts(find_two_sided_matches(tables)).drop(
        "method", "drawn"
    )
    return matches.withColumns({"step": step, "apart": exclusion_reason})


def _exclude_placeholder(rows: DataFrame, athlete: DataFrame) -> DataFrame:
    """Drop rows for the placeholder athlete, which represents a different person in every match."""
    placeholders = athlete.filter(F.col("name") == PLACEHOLDER_NAME).selectExpr(
        "id AS athlete_id"
    )
    return skew_join(rows, placeholders, "athlete_id", "left_anti")


def _compute_progressions(matches: DataFrame, athlete: DataFrame) -> DataFrame:
    """Build a ``run`` struct (next match, next stage, conflict) per athlete, tournament and step.

    The next match is set only if the athlete has exactly one match at each of the two steps.
    """
    appearances = (
        symmetrize_pairs(matches.filter("apart IS NULL"))
        .groupBy("athlete_id", *TOURNAMENT_KEY, "step", "stage")
        .agg(
            F.expr("IF(count(*) = 1, min(match_id), NULL) AS match_id"),
            F.expr("bool_or(athlete_id = loser_id) AS lost"),
        )
    )
    window_spec = f"PARTITION BY athlete_id, {', '.join(TOURNAMENT_KEY)} ORDER BY step"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    conflict_expr = f"""CASE
        WHEN match_id IS NULL THEN 'repeated_stage'
        WHEN stage <> '3RD' AND bool_or(lost OR stage = '3RD') {over_preceding} THEN 'after_defeat'
        WHEN stage = '3RD' AND bool_or(stage = 'SF' AND NOT lost) {over_preceding}
            THEN 'finalist_for_third'
    END"""
    progression_expr = f"""struct(IF(match_id IS NULL, NULL, lead(match_id) OVER ({window_spec})) AS next_id,
                     lead(stage) OVER ({window_spec}) AS next_stage, {conflict_expr} AS conflict) AS run"""
    return _exclude_placeholder(appearances, athlete).selectExpr(
        "athlete_id", *TOURNAMENT_KEY, "step", progression_expr
    )


def _resolve_bracket_ids(linked: DataFrame) -> DataFrame:
    """Resolve each ``match_id`` to the last match it leads to (``bracket_id``) by pointer jumping.

    A third-place match joins the bracket of the lowest-ID semifinal that feeds it.
    """
    semifinals = (
        linked.filter(
            "stage = 'SF' AND loser.next_stage = '3RD' AND loser.next_id IS NOT NULL"
        )
        .groupBy(F.expr("loser.next_id AS third_id"))
        .agg(F.min("match_id").alias("semifinal_id"))
        .withColumnRenamed("third_id", "match_id")
    )
    pointers = (
        linked.filter("apart IS NULL")
        .join(semifinals, "match_id", "left")
        .selectExpr(
            "match_id", "coalesce(next_match_id, semifinal_id, match_id) AS bracket_id"
        )
    )
    for _ in range((len(KNOCKOUT_STAGES) - 2).bit_length()):
        next_hops = pointers.selectExpr(
            "match_id AS bracket_id", "bracket_id AS further_id"
        )
        joined = skew_join(pointers, next_hops, "bracket_id")
        pointers = materialize(
            joined.selectExpr("match_id", "further_id AS bracket_id")
        )
    return pointers


def rebuild_brackets(tables: Tables) -> DataFrame:
    """Return every decided match with its position in a tournament bracket, if it has one.

    A tournament is keyed by competition, year and weight class. ``next_match_id`` is the winner's
    next recorded match in it. Matches that lead to the same last match form a bracket, with that
    match's ID as ``bracket_id``. The data has gaps and doesn't distinguish divisions, so a tournament
    may have several brackets. If the last match is a final, its winner is the ``champion_id``.

    ``status`` is 'sound' for a valid match; 'no_tournament' or 'no_knockout' for a match outside all
    brackets; or a conflict type: 'repeated_stage', 'after_defeat' or 'finalist_for_third'.
    ``winner_place`` and ``loser_place`` are set where a valid match determines them, and only a
    valid final produces a champion.
    """
    linked = matches = materialize(_get_decided_matches(tables))
    progressions = _compute_progressions(matches, tables.athlete)
    for side in ("winner", "loser"):
        renamed = progressions.withColumnsRenamed(
            {"athlete_id": f"{side}_id", "run": side}
        )
        linked = skew_join(
            linked, renamed, [f"{side}_id", *TOURNAMENT_KEY, "step"], "left"
        )
    derived_columns = {
        "next_match_id": "IF(stage = 'SF' AND winner.next_stage = '3RD' OR stage = '3RD', "
        "NULL, winner.next_id)",
        "status": "coalesce(apart, winner.conflict, loser.conflict, 'sound')",
    }
    linked = materialize(
        linked.withColumns(
            {name: F.expr(expr) for name, expr in derived_columns.items()}
        )
    )
    finals = linked.filter("stage = 'F' AND status = 'sound'")
    champions = finals.selectExpr("match_id AS bracket_id", "winner_id AS champion_id")
    outcomes = skew_join(_resolve_bracket_ids(linked), champions, "bracket_id", "left")
    return linked.join(outcomes, "match_id", "left").selectExpr(
        *TOURNAMENT_KEY,
        "bracket_id",
        "stage",
        "match_id",
        "winner_id",
        "loser_id",
        "next_match_id",
        "champion_id",
        f"IF(status = 'sound', {_build_place_expr(WINNER_PLACES)}, NULL) AS winner_place",
        f"IF(status = 'sound' AND loser.next_stage IS NULL, {_build_place_expr(LOSER_PLACES)}, NULL) "
        "AS loser_place",
        "status",
    )


def compute_placings(brackets: DataFrame, athlete: DataFrame) -> DataFrame:
    """Compute each named athlete's ``wins``, ``losses`` and final ``place`` per bracket.

    A tournament's matches outside its brackets are counted in a row with a null ``bracket_id``.
    ``contradicted`` is true if any of the row's matches conflicts with other records.
    """
    athlete_results = brackets.selectExpr(
        *TOURNAMENT_KEY,
        "bracket_id",
        "status",
        """stack(2, winner_id, true, winner_place,
                    loser_id, false, loser_place) AS (athlete_id, won, place)""",
    )
    return (
        _exclude_placeholder(athlete_results, athlete)
        .groupBy(*TOURNAMENT_KEY, "bracket_id", "athlete_id")
        .agg(
            F.expr("count_if(won) AS wins"),
            F.expr("count_if(NOT won) AS losses"),
            F.expr("min(place) AS place"),
            F.expr(
                "bool_or(bracket_id IS NOT NULL AND status <> 'sound') AS contradicted"
            ),
        )
    )
