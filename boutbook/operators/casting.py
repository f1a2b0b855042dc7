"""Cast a snapshot's string columns to the types of the live tables.

A failed cast returns null and sets ``error``, so that one invalid value doesn't fail the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions.numbers import is_bad_id, is_bad_year, to_integer


def cast_matches(match: DataFrame) -> DataFrame:
    """Cast ``id`` and ``year``, keeping the originals as ``id_text`` and ``year_text``."""
    return match.withColumnsRenamed({"id": "id_text", "year": "year_text"}).withColumns(
        {
            "id": to_integer("id_text"),
            "year": to_integer("year_text", "int"),
            "error": F.when(is_bad_id("id_text"), "bad_id").when(
                is_bad_year("year_text"), "bad_year"
            ),
        }
    )


def cast_performances(performance: DataFrame) -> DataFrame:
    """Cast ``match_id``, keeping the original as ``match_id_text``."""
    return performance.withColumnRenamed("match_id", "match_id_text").withColumns(
        {
            "match_id": to_integer("match_id_text"),
            "error": F.when(is_bad_id("match_id_text"), "bad_match_id"),
        }
    )
