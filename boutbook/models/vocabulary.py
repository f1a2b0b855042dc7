"""Normalize free-text methods into a canonical vocabulary of techniques.

Techniques are inferred from the data, so new ones require no code change. Spellings with the same
letters and digits map to one term, a rare term within one edit of a much more frequent one is
treated as a typo, and a leading word such as 'flying' marks a variation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutbook.functions.names import normalize_text
from boutbook.operators.skew import skew_join
from boutbook.operators.spelling import join_within_one_edit
from boutbook.sources.scratch import materialize

# Non-finish outcomes as (name, family, pattern). Patterns are matched against normalized text.
OUTCOME_RULES = (
    ("Unknown", "unknown", r"^(?:n/?a|[^\p{L}\p{N}]*)$"),
    ("Points", "decision", r"^(?:pts|points)(?![a-z])"),
    ("Advantages", "decision", r"^adv(?:antages?)?\b"),
    ("Penalties", "decision", r"^pen(?:alty|alties)?\b"),
    ("Referee decision", "decision", r"^(?:ref(?:eree)?\.? )?decision\b"),
    ("Overtime", "decision", r"^ebi\b"),
    ("Draw", "decision", r"^(?:draw|tie)$"),
    ("Forfeit", "stoppage", r"^(?:forfeit|walk ?over|w/?o|no[ -]show)\b"),
    ("No contest", "stoppage", r"^(?:nc|no contest)$"),
    ("Disqualification", "stoppage", r"^(?:dq|disqualification)\b"),
    ("Injury", "stoppage", r"\binjury\b"),
)

# Finish families and their keyword patterns. The first matching rule applies.
FAMILY_RULES = (
    ("compression", r"slicer|crush"),
    ("choke", r"choke|strangle|triangle|guillotine|necktie|smother|headlock|ezekiel"),
    ("leg lock", r"\b(?:ankle|foot|heel|hip|knee|leg|toe)"),
    ("arm lock", r"\b(?:americana|arm|elbow|key ?lock|kimura|omoplata|shoulder|wrist)"),
    ("spine lock", r"crank|neck|spine|twister"),
)
OTHER_FAMILY = "other finish"

# Technique abbreviations and their expansions.
ABBREVIATIONS = {
    "RNC": "rear naked choke",
    "IHH": "inside heel hook",
    "OHH": "outside heel hook",
}

# Words that describe a technique's entry, side or position.
KNOWN_VARIATIONS = """
    flying inside inverted jumping mounted outside reverse rolling standing straight
""".split()
# Minimum effective number of techniques (inverse Simpson index) to infer any other variation word.
MIN_TECHNIQUES_PER_VARIATION = 3

# Typo thresholds: the minimum term length, and the minimum frequency ratio of correction to typo.
MIN_TYPO_LENGTH = 6
TYPO_RATIO = 10


def _normalize_term(column: str) -> Column:
    return F.regexp_replace(column, r"[^\p{L}\p{N}]+", "")


def _first_match(column: str, rules: list[tuple[Column, str]]) -> Column:
    return F.coalesce(
        *(F.when(F.rlike(column, F.lit(pattern)), value) for value, pattern in rules)
    )


def _expand_abbreviations(text: Column) -> Column:
    for abbreviation, expansion in ABBREVIATIONS.items():
        text = F.regexp_replace(text, rf"(?i)\b{abbreviation}\b", expansion)
    return text


def _find_variation_words(parts: DataFrame) -> DataFrame:
    """Find the ``lead`` words that mark a variation and are not part of a technique's name.

    The support for a (``lead``, ``rest``) pair is the lesser of its own match count and that of
    ``rest`` as a standalone term. Total support must cover most of the lead word's matches and be
    spread over several techniques, so a few outlier rows cannot create a variation.
    """
    term_counts = parts.groupBy(F.expr("term AS rest")).agg(
        F.sum("match_count").alias("alone")
    )
    pair_counts = parts.groupBy("lead", "rest").agg(F.sum("match_count").alias("led"))
    support = "double(least(led, coalesce(alone, 0)))"
    has_enough_techniques = f"pow(sum({support}), 2) >= {MIN_TECHNIQUES_PER_VARIATION} * sum(pow({support}, 2))"
    return (
        skew_join(pair_counts, term_counts, "rest", "left")
        .groupBy("lead")
        .agg(
            F.expr(
                f"2 * sum({support}) > sum(led) AND {has_enough_techniques} AS learned"
            )
        )
        .filter(F.col("learned") | F.col("lead").isin(KNOWN_VARIATIONS))
    )


def _split_variations(finishes: DataFrame) -> DataFrame:
    """Split each method into its ``variation`` and the base technique's ``term``."""
    parts = finishes.withColumns(
        {
            "term": _normalize_term("folded"),
            "lead": F.substring_index("folded", " ", 1),
            "rest": F.regexp_extract("folded", " (.*)", 1),
        }
    ).withColumn("rest", _normalize_term("rest"))
    has_variation = "learned IS NOT NULL AND rest <> ''"
    return skew_join(parts, _find_variation_words(parts), "lead", "left").selectExpr(
        "method",
        "match_count",
        f"IF({has_variation}, lead, NULL) AS variation",
        f"IF({has_variation}, rest, term) AS term",
        f"IF({has_variation}, substr(tidy, instr(tidy, ' ') + 1), tidy) AS tidy",
        f"IF({has_variation}, substr(folded, instr(folded, ' ') + 1), folded) AS folded",
    )


def _correct_typos(finishes: DataFrame) -> DataFrame:
    """Replace each misspelled ``term`` with the most frequent term at edit distance 1."""
    term_counts = finishes.groupBy("term").agg(F.sum("match_count").alias("uses"))
    term_counts = term_counts.filter(f"length(term) >= {MIN_TYPO_LENGTH}")
    frequent_terms = term_counts.filter(f"uses >= {TYPO_RATIO}").toDF(
        "meant", "meant_uses"
    )
    candidates = join_within_one_edit(
        term_counts.select("term"), frequent_terms.select("meant")
    )
    corrections = (
        skew_join(candidates.join(term_counts, "term"), frequent_terms, "meant")
        .filter(f"meant_uses >= {TYPO_RATIO} * uses")
        .groupBy("term")
        .agg(F.expr("min_by(meant, struct(-meant_uses, meant)) AS meant"))
    )
    corrected = skew_join(finishes, corrections, "term", "left")
    return corrected.withColumn("term", F.coalesce("meant", "term"))


def build_method_vocabulary(match: DataFrame) -> DataFrame:
    """Map each ``method`` to its ``technique``, ``variation``, ``family`` and ``is_finish``.

    A technique's canonical name is its most frequent spelling. Unlike the exact matching used in
    the reports, ``is_finish`` ignores case and surrounding whitespace.
    """
    outcome = _first_match(
        "folded",
        [
            (F.expr(f"struct('{name}' AS technique, '{family}' AS family)"), pattern)
            for name, family, pattern in OUTCOME_RULES
        ],
    )
    methods = materialize(
        match.groupBy("method")
        .agg(F.count("*").alias("match_count"))
        .withColumn(
            "tidy",
            F.expr(r"trim(regexp_replace(coalesce(method, ''), r'(?U)\s+', ' '))"),
        )
        .withColumn("tidy", _expand_abbreviations(F.col("tidy")))
        .withColumn("folded", normalize_text("tidy"))
        .withColumn("outcome", outcome)
    )
    finishes = materialize(_split_variations(methods.filter("outcome IS NULL")))
    finishes = materialize(_correct_typos(finishes))
    sort_key = "struct(meant IS NOT NULL, variation IS NOT NULL, -match_count, tidy)"
    family = _first_match(
        "name.folded", [(F.lit(name), pattern) for name, pattern in FAMILY_RULES]
    )
    techniques = (
        finishes.groupBy("term")
        .agg(F.expr(f"min_by(struct(tidy, folded), {sort_key}) AS name"))
        .select(
            "term",
            F.expr("upper(left(name.tidy, 1)) || substr(name.tidy, 2) AS technique"),
            F.coalesce(family, F.lit(OTHER_FAMILY)).alias("family"),
        )
    )
    finish_methods = skew_join(finishes, techniques, "term").selectExpr(
        "method", "match_count", "technique", "variation", "family", "true AS is_finish"
    )
    non_finish_methods = methods.filter("outcome IS NOT NULL").selectExpr(
        "method", "match_count", "outcome.*", "false AS is_finish"
    )
    return finish_methods.unionByName(non_finish_methods, allowMissingColumns=True)


def count_techniques(vocabulary: DataFrame) -> DataFrame:
    """Count occurrences of each finishing technique across all its spellings and variations."""
    return (
        vocabulary.filter("is_finish")
        .groupBy("family", "technique")
        .agg(
            F.sum("match_count").alias("num_occurrences"),
            F.count("*").alias("spellings"),
            F.count_distinct("variation").alias("variations"),
        )
    )
