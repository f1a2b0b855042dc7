"""Reports on finish method frequency and submission specialists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutbook.functions.methods import (
    FinishRule,
    is_finish,
    is_suspect_finish,
    method_kind,
)
from boutbook.functions.numbers import percent
from boutbook.operators.guards import require_rows
from boutbook.operators.numbering import number_sorted_rows
from boutbook.operators.skew import skew_join
from boutbook.reports.records import (
    filter_known_athletes,
    filter_profiled_athletes,
    join_match_columns,
)
from boutbook.tables import Tables

DEFAULT_METHOD = "Armbar"
SUBMISSION_URL_PREFIX = "/submissions?submission="

# Counts must exceed these thresholds for an athlete's or method's statistics to be meaningful.
WINS_THRESHOLD = 10
SUBMISSIONS_THRESHOLD = 1
MATCHES_THRESHOLD = 40

_SPECIALIST_COLUMNS = (
    "name",
    "id",
    "wins",
    "submissions",
    "win_percent",
    "sub_percent",
)
_EXPERIENCE_AGGREGATES = (
    "count(*) AS total_matches",
    "count_if(result = 'W') AS wins",
    "count_if(result = 'W' AND finish) AS finish_wins",
)


def _filter_qualified_athletes(
    counts: DataFrame, athlete: DataFrame, few_wins: int
) -> DataFrame:
    """Keep athletes with a profile, more than ``few_wins`` wins and a known win by finish."""
    experienced = counts.filter(f"wins > {few_wins:d} AND finish_wins > 0")
    return experienced.withColumnRenamed("athlete_id", "id").join(
        filter_profiled_athletes(athlete), "id"
    )


def _with_specialist_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "win_percent": percent("wins", "total_matches"),
            "sub_percent": percent("submissions", "wins"),
        }
    )


def specialists(
    tables: Tables,
    method: str = DEFAULT_METHOD,
    strict: bool = False,
    few_wins: int = WINS_THRESHOLD,
    few_submissions: int = SUBMISSIONS_THRESHOLD,
    finish_rule: FinishRule = is_finish,
) -> DataFrame:
    """Return experienced athletes who win by ``method``, with its share of their wins."""
    is_target_method = (F.col("method") == F.lit(method)).alias("chosen")
    counts = (
        join_match_columns(
            tables, is_target_method, finish_rule("method").alias("finish")
        )
        .groupBy("athlete_id")
        .agg(
            *map(F.expr, _EXPERIENCE_AGGREGATES),
            F.expr("count_if(result = 'W' AND chosen) AS submissions"),
        )
        .filter(f"submissions > {few_submissions:d}")
    )
    qualified = _filter_qualified_athletes(counts, tables.athlete, few_wins)
    report = _with_specialist_rates(qualified).select(*_SPECIALIST_COLUMNS)
    return (
        require_rows(report, f"the list of {method!r} specialists")
        if strict
        else report
    )


def get_specialists_by_method(
    tables: Tables,
    few_wins: int = WINS_THRESHOLD,
    few_submissions: int = SUBMISSIONS_THRESHOLD,
) -> DataFrame:
    """Compute ``specialists`` for every ``method`` at once."""
    performances = join_match_columns(tables, "method", is_finish().alias("finish"))
    athlete_totals = performances.groupBy("athlete_id").agg(
        *map(F.expr, _EXPERIENCE_AGGREGATES)
    )
    method_counts = (
        performances.filter("result = 'W' AND method IS NOT NULL")
        .groupBy(F.col("athlete_id").alias("id"), "method")
        .agg(F.count("*").alias("submissions"))
        .filter(f"submissions > {few_submissions:d}")
    )
    joined = skew_join(
        method_counts,
        _filter_qualified_athletes(athlete_totals, tables.athlete, few_wins),
        "id",
    )
    return _with_specialist_rates(joined).select("method", *_SPECIALIST_COLUMNS)


def get_finish_performances(tables: Tables, *columns: str) -> DataFrame:
    """Return performances in matches with a known finish, adding the given match columns."""
    return join_match_columns(
        tables._replace(match=tables.match.filter(is_finish())), *columns
    )


def count_finish_wins(tables: Tables) -> DataFrame:
    """Count known wins by finish for each athlete who has any, with or without a profile."""
    counts = (
        get_finish_performances(tables)
        .filter("result = 'W'")
        .groupBy(F.col("athlete_id").alias("id"))
        .agg(F.count("*").alias("total_submissions"))
    )
    return counts.join(tables.athlete, "id").select("name", "id", "total_submissions")


def get_common_finishes(
    match: DataFrame,
    few_matches: int = MATCHES_THRESHOLD,
    finish_rule: FinishRule = is_finish,
) -> DataFrame:
    """Return finish methods with more than ``few_matches`` matches, grouped by exact text."""
    counts = match.groupBy("method").agg(F.count("*").alias("num_occurrences"))
    return counts.filter(finish_rule("method")).filter(
        f"num_occurrences > {few_matches:d}"
    )


def finish_frequency(
    match: DataFrame,
    strict: bool = False,
    few_matches: int = MATCHES_THRESHOLD,
    finish_rule: FinishRule = is_finish,
) -> DataFrame:
    """Return ``get_common_finishes`` sorted by method, with the row number as ``position``."""
    common_finishes = get_common_finishes(match, few_matches, finish_rule)
    numbered = number_sorted_rows(common_finishes, ["method"], "position")
    report = numbered.selectExpr("method", "num_occurrences", "int(position)")
    return require_rows(report, "the list of common finishes") if strict else report


def build_finish_menu(frequency: DataFrame) -> DataFrame:
    """Build a label and a link for each row of ``finish_frequency``."""
    return frequency.select(
        "method",
        F.expr("concat(method, ' (', num_occurrences, ')') AS label"),
        F.concat(F.lit(SUBMISSION_URL_PREFIX), "method").alias("link"),
        "position",
    )


def classify_methods(match: DataFrame) -> DataFrame:
    """Count matches per distinct method, classify each method and flag suspect classifications."""
    counts = match.groupBy("method").agg(F.count("*").alias("match_count"))
    return counts.withColumns({"kind": method_kind(), "suspect": is_suspect_finish()})


def compute_finish_trends(match: DataFrame) -> DataFrame:
    """Compute each finish method's yearly share, rank and year-over-year change in share.

    Methods are free text, so their cardinality is unbounded. Ranks are computed from a histogram of
    occurrence counts instead, which has few rows per year.
    """
    counts = (
        match.filter(is_finish() & F.isnotnull("year"))
        .groupBy("year", "method")
        .agg(F.count("*").alias("num_occurrences"))
    )
    year_window = Window.partitionBy("year")
    higher_counts_window = year_window.orderBy(F.desc("num_occurrences")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        counts.groupBy("year", "num_occurrences")
        .count()
        .withColumn("ahead", F.sum("count").over(higher_counts_window))
        .withColumn("total", F.sum(F.expr("count * num_occurrences")).over(year_window))
    )
    prev_year_totals = counts.groupBy(F.expr("year + 1L AS year")).agg(
        F.sum("num_occurrences").alias("total_before")
    )
    prev_year_window = (
        Window.partitionBy("method")
        .orderBy(F.expr("bigint(year)"))
        .rangeBetween(-1, -1)
    )
    counts_with_prev = counts.withColumn(
        "before", F.sum("num_occurrences").over(prev_year_window)
    )
    year_stats = ranks.join(prev_year_totals, "year", "left")
    return skew_join(
        counts_with_prev, year_stats, ["year", "num_occurrences"]
    ).selectExpr(
        "year",
        "method",
        "num_occurrences",
        "num_occurrences / total AS share",
        "int(coalesce(ahead, 0) + 1) AS year_rank",
        "num_occurrences / total - coalesce(before, 0) / total_before AS share_change",
    )


def get_top_finishes_per_athlete(tables: Tables) -> DataFrame:
    """Return each athlete's most frequent finish method in wins and in losses."""
    method_counts = (
        get_finish_performances(tables, "method")
        .filter("result IN ('W', 'L')")
        .groupBy("athlete_id", "method")
        .agg(
            F.expr("count_if(result = 'W') AS won"),
            F.expr("count_if(result = 'L') AS lost"),
        )
    )
    top_finishes = method_counts.groupBy("athlete_id").agg(
        F.expr("sum(won) AS finish_wins"),
        F.expr("sum(lost) AS finish_losses"),
        F.expr("count_if(won > 0) AS techniques"),
        F.expr(
            "min_by(method, struct(-won, method)) FILTER (WHERE won > 0) AS best_method"
        ),
        F.expr("max(won) AS best_count"),
        F.expr(
            "min_by(method, struct(-lost, method)) FILTER (WHERE lost > 0) AS worst_method"
        ),
        F.expr("max(lost) AS worst_count"),
    )
    return filter_known_athletes(top_finishes, tables.athlete)
