"""Read and write tables as UTF-8 CSV files with headers, with a lossless round trip.

Null is written as an empty field and '' as an empty pair of quotes, so no null sentinel is needed.
"""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.functions.csv_text import quote, quote_if_needed
from boutbook.operators.numbering import ROW_IN_PARTITION
from boutbook.sources.filesystem import FileSystem
from boutbook.sources.plain import write_and_commit
from boutbook.tables import Tables

# IDs and years are quoted only if needed, even in snapshots, where they are still strings.
BARE_COLUMNS = ("id", "match_id", "athlete_id", "year")
# Most readers cannot split a file with quoted line breaks, so keep the files small.
RECORDS_PER_FILE = 250_000


def _build_read_options() -> dict[str, str]:
    return {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        # With this option's default value, Spark drops NUL characters.
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        # Spark reads an empty field, and any text equal to this option, as null.
        "nullValue": uuid4().hex,
    }


def _write_table(table: DataFrame, path: str) -> None:
    fields = (
        (quote_if_needed if column in BARE_COLUMNS else quote)(
            F.expr(f"string({column})")
        )
        for column in table.columns
    )
    records = table.select(F.concat_ws(",", *fields))
    # Spark always writes the first part file. The null row gives it a header even with no records.
    padded = table.sparkSession.sql("SELECT string(NULL) AS record").union(records)
    is_file_start = F.expr(f"{ROW_IN_PARTITION} % {RECORDS_PER_FILE} = 0")
    lines = padded.select(
        F.concat_ws("\n", F.when(is_file_start, ",".join(table.columns)), "record")
    )
    lines.write.options(maxRecordsPerFile=RECORDS_PER_FILE).text(
        path, compression="none"
    )
    FileSystem(table.sparkSession, path).change_extension(path, ".txt", ".csv")


def write_csv_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    extras: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write each table to ``<folder>/<table>.csv/part-*.csv``, replacing any existing output.

    ``extras`` are written alongside as Parquet, so that a CSV load of the directory ignores them.
    """
    writers = {
        f"{name}.csv": partial(_write_table, table) for name, table in tables.items()
    }
    writers |= {
        f"{name}.parquet": table.write.parquet for name, table in (extras or {}).items()
    }
    write_and_commit(spark, folder, writers)


def read_csv_tables(
    spark: SparkSession, folder: str, schemas: Mapping[str, str]
) -> Tables:
    """Read the three tables written by ``write_csv_tables``, using the given schemas."""
    schemas_by_path = {
        f"{folder}/{name}.csv": schema for name, schema in schemas.items()
    }
    return Tables(
        *(
            spark.read.load(path, "csv", schema, **_build_read_options())
            for path, schema in schemas_by_path.items()
        )
    )
