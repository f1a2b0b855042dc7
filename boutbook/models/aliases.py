"""Entity resolution: match name-only opponents to athlete profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.graph.bouts import find_bouts, symmetrize_pairs
from boutbook.operators.skew import hint_shuffle_join, skew_join
from boutbook.operators.spelling import find_alias_candidates
from boutbook.reports.records import join_match_columns
from boutbook.sources.scratch import materialize
from boutbook.tables import Tables, union_all

# Score contribution of each feature, set by hand because there are no labelled pairs. An exact
# name match alone scores below MATCH_THRESHOLD, because different athletes often share a name.
SCORING_RULES = (
    "IF(distance = 0, 2, 1)",
    "IF(year_gap <= 1, 1, 0)",
    "CASE WHEN year_gap > 10 THEN -3 WHEN year_gap > 4 THEN -1 ELSE 0 END",
    "CASE WHEN shared_weights > 0 THEN 1 WHEN both_weighed THEN -1 ELSE 0 END",
    "least(shared_opponents, 3)",
)
MATCH_THRESHOLD = 4
REVIEW_THRESHOLD = 2
MIN_SCORE_MARGIN = 2

_PAIR_KEYS = ["unlinked_id", "profile_id"]
# Ignore classes without a number, such as the open class, since they don't indicate body weight.
_WEIGHT_CLASS_EXPR = (
    "IF(weight RLIKE '[0-9]', upper(replace(weight, ' ')), NULL) AS weight_class"
)


def _filter_by_athletes(rows: DataFrame, athlete_ids: DataFrame) -> DataFrame:
    return skew_join(rows, hint_shuffle_join(athlete_ids), "athlete_id", "left_semi")


def _get_athlete_traits(
    tables: Tables, appearances: DataFrame, athlete_ids: DataFrame
) -> DataFrame:
    """Return each athlete's distinct weight classes and opponents as ``kind`` and ``trait``."""
    opponents = _filter_by_athletes(symmetrize_pairs(find_bouts(tables)), athlete_ids)
    traits = [
        appearances.selectExpr(
            "athlete_id", "'weight' AS kind", "weight_class AS trait"
        ),
        opponents.selectExpr(
            "athlete_id", "'opponent' AS kind", "string(opponent_id) AS trait"
        ),
    ]
    return union_all(traits).filter("trait IS NOT NULL").distinct()


def _count_shared_traits(pairs: DataFrame, traits: DataFrame) -> DataFrame:
    """Count each pair's shared traits and flag pairs that have fought each other."""
    unlinked_traits = traits.withColumnRenamed("athlete_id", "unlinked_id")
    profile_traits = traits.selectExpr(
        "athlete_id AS profile_id", "kind", "trait", "true AS shared"
    )
    pair_traits = skew_join(pairs, hint_shuffle_join(unlinked_traits), "unlinked_id")
    return (
        skew_join(
            pair_traits,
            hint_shuffle_join(profile_traits),
            ["profile_id", "kind", "trait"],
            "left",
        )
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.expr("count_if(shared AND kind = 'weight') AS shared_weights"),
            F.expr("count_if(shared AND kind = 'opponent') AS shared_opponents"),
            F.expr(
                "bool_or(kind = 'opponent' AND trait = string(profile_id)) AS have_met"
            ),
        )
    )


def score_alias_candidates(tables: Tables) -> DataFrame:
    """Add career overlap features and a ``score`` to each pair from ``find_alias_candidates``."""
    pairs = materialize(find_alias_candidates(tables.athlete).drop("candidates"))
    athlete_ids = pairs.select(
        F.explode(F.array(*_PAIR_KEYS)).alias("athlete_id")
    ).distinct()
    appearances = materialize(
        _filter_by_athletes(
            join_match_columns(tables, "year", F.expr(_WEIGHT_CLASS_EXPR)), athlete_ids
        )
        .select("athlete_id", "year", "weight_class")
        .distinct()
    )
    careers = appearances.groupBy("athlete_id").agg(
        F.expr(
            "struct(min(year) AS debut, max(year) AS last, count(weight_class) > 0 AS weighed)"
        )
    )
    traits = materialize(_get_athlete_traits(tables, appearances, athlete_ids))
    shared_counts = _count_shared_traits(pairs.select(*_PAIR_KEYS), traits)
    features = pairs.join(hint_shuffle_join(shared_counts), _PAIR_KEYS, "left").fillna(
        {"shared_weights": 0, "shared_opponents": 0, "have_met": False}
    )
    for key, side in zip(_PAIR_KEYS, ("one", "other")):
        features = skew_join(
            features, hint_shuffle_join(careers.toDF(key, side)), key, "left"
        )
    gap_expr = (
        "greatest(bigint(one.debut) - other.last, bigint(other.debut) - one.last)"
    )
    return (
        features.withColumn("year_gap", F.expr(f"IF({gap_expr} < 0, 0, {gap_expr})"))
        .withColumn("both_weighed", F.expr("one.weighed AND other.weighed"))
        .withColumn("score", F.expr(" + ".join(SCORING_RULES)))
        .drop("one", "other", "both_weighed")
    )


def resolve_aliases(tables: Tables) -> DataFrame:
    """Return ``score_alias_candidates`` with a ``decision``: 'same', 'uncertain' or 'different'.

    Athletes who have fought each other are 'different' regardless of score. A name-only athlete
    matches at most one profile, which must lead the other candidates by ``MIN_SCORE_MARGIN`` or more.
    """
    scored = materialize(score_alias_candidates(tables))
    score_counts = scored.filter("NOT have_met").groupBy("unlinked_id", "score").count()
    # Scores are small integers, so each window partition has only a few rows.
    close_rivals_expr = f"""sum(count) OVER (PARTITION BY unlinked_id ORDER BY score
        RANGE BETWEEN {MIN_SCORE_MARGIN - 1} PRECEDING AND UNBOUNDED FOLLOWING) - 1 AS close_rivals"""
    decision = f"""CASE WHEN have_met OR score < {REVIEW_THRESHOLD} THEN 'different'
                        WHEN score >= {MATCH_THRESHOLD} AND close_rivals = 0 THEN 'same'
                        ELSE 'uncertain' END AS decision"""
    competing_counts = score_counts.selectExpr(
        "unlinked_id", "score", close_rivals_expr
    )
    return skew_join(
        scored, hint_shuffle_join(competing_counts), ["unlinked_id", "score"], "left"
    ).selectExpr(*scored.columns, decision)
