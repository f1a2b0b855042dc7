"""Parse incoming CSV files, each using its own header, and detect invalid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutbook.functions.csv_text import MALFORMED_RECORD, split_fields, split_records
from boutbook.functions.numbers import is_bad_id, is_bad_year, to_integer
from boutbook.operators.skew import skew_join
from boutbook.schemas import SNAPSHOT_SCHEMAS, parse_column_types
from boutbook.tables import Tables

_COLUMNS = {
    table: parse_column_types(schema) for table, schema in SNAPSHOT_SCHEMAS.items()
}
_ALL_COLUMNS = list(
    dict.fromkeys(column for columns in _COLUMNS.values() for column in columns)
)


def _is_valid_header(header_col: str) -> Column:
    """Check that a header contains only columns of the target table, without duplicates."""
    allowed_cols = F.coalesce(
        *(
            F.when(F.expr(f"table_name = '{table}'"), F.lit(list(columns)))
            for table, columns in _COLUMNS.items()
        )
    )
    return F.coalesce(
        F.array_intersect(header_col, allowed_cols) == F.col(header_col), F.lit(False)
    )


def _evaluate_once(expr: Column) -> Column:
    """Explode a one-element array so Spark does not inline an expensive expression at each use."""
    return F.explode(F.array(expr))


def bind_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``header`` with ``positions``, the field index of each snapshot column.

    The index is -1 for a missing column. The whole array is null if the header is invalid.
    """
    indices_sql = ", ".join(
        f"int(array_position(header, '{column}')) - 1" for column in _ALL_COLUMNS
    )
    positions = F.when(_is_valid_header("header"), F.expr(f"array({indices_sql})"))
    parsed = files.withColumn("header", _evaluate_once(split_fields(F.col("header"))))
    return parsed.withColumn("positions", positions).drop("header")


def split_files(files: DataFrame) -> DataFrame:
    """Split files stored as ``path``, ``table_name`` and ``content`` rows into records.

    The output has the same format as ``read_csv_records``, which reads from a directory.
    """
    with_records = files.select(
        "path", "table_name", split_records(F.col("content")).alias("records")
    )
    with_header = with_records.withColumns(
        {"header": F.get("records", 0), "readable": F.lit(True)}
    )
    explode_sql = (
        "posexplode(IF(size(records) = 0, array(''), records)) AS (record_no, record)"
    )
    # File sizes are skewed, so rebalance the records before the more expensive parsing.
    return (
        bind_headers(with_header)
        .selectExpr("* EXCEPT (records)", explode_sql)
        .hint("rebalance")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Map each record's fields to columns using its file's header.

    Each row has a 1-based ``record_no``, a string column per snapshot column, and a ``reason`` if
    it is invalid. A file with an invalid header or encoding yields a single row, numbered 0.
    """
    records = records.filter("(record_no > 0) = (positions IS NOT NULL AND readable)")
    parsed = records.withColumn(
        "fields", _evaluate_once(split_fields(F.col("record")))
    ).selectExpr(
        "*",
        *(
            f"get(fields, positions[{i}]) AS {name}"
            for i, name in enumerate(_ALL_COLUMNS)
        ),
    )
    has_bad_number = is_bad_id("id") | is_bad_id("match_id") | is_bad_id("athlete_id")
    missing_value_sql = """table_name <> 'performance' AND id IS NULL
                 OR table_name = 'athlete' AND name IS NULL"""
    reason = (
        F.when(~F.col("readable"), "bad_encoding")
        .when(F.isnull("positions"), "bad_header")
        .when(F.col("record") == MALFORMED_RECORD, "bad_quoting")
        .when(F.expr("size(fields) > array_max(positions) + 1"), "extra_fields")
        .when(has_bad_number | is_bad_year("year"), "bad_number")
        .when(F.expr(missing_value_sql), "missing_value")
    )
    record_no = F.col("record_no").cast("bigint")
    return parsed.select(
        "path", "table_name", record_no, *_ALL_COLUMNS, reason.alias("reason")
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the path, record number and reason for each parsed record that cannot be loaded."""
    return records.filter("reason IS NOT NULL").select("path", "record_no", "reason")


def find_conflicting_records(records: DataFrame) -> DataFrame:
    """Report duplicate ids and dangling references in valid records, like ``find_invalid_records``."""
    keys = records.selectExpr(
        "path",
        "record_no",
        """stack(3, table_name, id, true, 'athlete', athlete_id, false, 'match', match_id, false)
           AS (parent, written, is_own)""",
    )
    keys = keys.filter("written IS NOT NULL").withColumn("id", to_integer("written"))
    primary_key_counts = keys.groupBy("id", "parent").agg(
        F.count_if("is_own").alias("holders")
    )
    reason = """CASE WHEN holders = 0 THEN 'dangling_references'
                     WHEN holders > 1 AND is_own THEN 'duplicate_ids' END AS reason"""
    return find_invalid_records(
        skew_join(keys, primary_key_counts, ["id", "parent"]).selectExpr("*", reason)
    )


def records_as_snapshot(records: DataFrame) -> Tables:
    """Convert the valid parsed records to snapshot tables."""

    def build_table(name: str) -> DataFrame:
        return records.filter(f"table_name = '{name}' AND reason IS NULL").select(
            *(
                column if data_type == "string" else to_integer(column).alias(column)
                for column, data_type in _COLUMNS[name].items()
            )
        )

    return Tables(*map(build_table, _COLUMNS))
