"""Column expressions that classify how a match ended from its free-text method."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Methods that are not a submission: scores, overtime results, decisions and placeholders.
SCORE_PREFIX = "Pts:"
OVERTIME_PREFIX = "EBI"
DECISIONS = (
    "N/A",
    "Points",
    "DQ",
    "Referee Decision",
    "Adv",
    "Pen",
    "---",
    "Advantages",
)

_SCORE = rf"^{SCORE_PREFIX} *([0-9]{{1,3}}) *x *([0-9]{{1,3}})(?![0-9])"

FinishRule = Callable[[str], Column]


def is_finish(method: str = "method") -> Column:
    """Return whether the method is a submission, or null if the method is null.

    There are too many techniques to list, so anything but a known non-submission is a finish.
    The comparison is case- and whitespace-sensitive.
    """
    method_col = F.col(method)
    return ~(
        method_col.startswith(SCORE_PREFIX)
        | method_col.startswith(OVERTIME_PREFIX)
        | method_col.isin(*DECISIONS)
    )


def method_kind(method: str = "method") -> Column:
    """Classify the method as 'missing', 'score', 'overtime', 'other' or 'finish'."""
    method_col = F.col(method)
    return (
        F.when(method_col.isNull(), "missing")
        .when(method_col.startswith(SCORE_PREFIX), "score")
        .when(method_col.startswith(OVERTIME_PREFIX), "overtime")
        .when(method_col.isin(*DECISIONS), "other")
        .otherwise("finish")
    )


def is_suspect_finish(method: str = "method") -> Column:
    """Flag methods that count as a finish only because they are blank, padded or differ in case."""
    decisions = "|".join(DECISIONS)
    non_finish_pattern = (
        rf"(?i)\A *+(?:{SCORE_PREFIX}|{OVERTIME_PREFIX}|(?:{decisions})? *\z)"
    )
    return F.coalesce(
        is_finish(method) & F.rlike(method, F.lit(non_finish_pattern)), F.lit(False)
    )


def score_margin(method: str = "method") -> Column:
    """Return the point margin of a score such as 'Pts: 4x2, Adv', or null if there is no score."""
    first_score, second_score = (
        F.nullif(F.regexp_extract(method, _SCORE, group), F.lit("")).cast("int")
        for group in (1, 2)
    )
    return F.abs(first_score - second_score)
