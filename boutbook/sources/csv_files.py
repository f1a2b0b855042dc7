"""Parallel reader for input CSV files of any size, including multiline records.

A line break inside quotes does not end a record, so a task that starts mid-file cannot find record
boundaries on its own. Each task therefore counts records for both cases: its split starting inside
quotes, and outside them. The cumulative quote count over a file's splits selects the right one.

Only one row of totals per split and the lines of multiline records are shuffled. All other lines
stay in their input partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutbook.functions.csv_text import MALFORMED_RECORD, is_valid_record
from boutbook.operators.csv_records import bind_headers
from boutbook.operators.skew import skew_join
from boutbook.sources.loose_files import list_scan_paths
from boutbook.sources.scratch import materialize, materialize_with_metrics
from boutbook.tables import TABLE_NAMES, union_all

# Broadcast split and file metadata for up to this many splits (128 TB at the default split size).
MAX_BROADCAST_SPLITS = 1_000_000

_TABLE_NAME_PATTERN = rf"^.*/({'|'.join(TABLE_NAMES)})(?:(?:\.csv)?/[^/]*)?\.csv$"


def _read_lines(files: DataFrame) -> DataFrame:
    """Return each line with running counts within its ``split``. The scan strips any BOM.

    A split's lines already arrive in order, so ``mapInArrow`` avoids a window's shuffle and sort.
    """

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_split, last_totals = None, {}
        for batch in batches:
            splits = np.asarray(batch["split_key"])
            is_split_start = np.r_[splits[0] != last_split, splits[1:] != splits[:-1]]

            def cumsum_by_split(name: str, values: np.ndarray) -> np.ndarray:
                totals = last_totals.get(name, 0) + np.cumsum(values, dtype=np.int64)
                totals -= np.maximum.accumulate((totals - values) * is_split_start)
                last_totals[name] = totals[-1]
                return totals

            quote_counts = np.asarray(batch["quotes"])
            is_nonblank = np.asarray(batch["written"])
            odd_parity = (
                cumsum_by_split("quotes", quote_counts) - quote_counts
            ) % 2 == 1
            increments = {
                "place": np.ones_like(odd_parity),
                "starts_if_closed": is_nonblank & ~odd_parity,
                "starts_if_open": is_nonblank & odd_parity,
            }
            batch = batch.append_column("odd", pa.array(odd_parity))
            last_split = splits[-1]
            for name, values in increments.items():
                batch = batch.append_column(
                    name, pa.array(cumsum_by_split(name, values))
                )
            yield batch

    lines = files.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "_metadata.file_size AS file_size",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split_key",
        "binary(value) AS line",
        """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
        r"value NOT IN ('', '\r') AS written",
    )
    counts_ddl = (
        "odd boolean, place bigint, starts_if_closed bigint, starts_if_open bigint"
    )
    with_counts = lines.mapInArrow(
        add_running_counts, f"{lines.schema.toNullable().toDDL()}, {counts_ddl}"
    )
    return with_counts.withColumn("line", F.expr("string(line)")).drop(
        "split_key", "written"
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and how many records start before it."""
    running_window = "OVER (PARTITION BY path ORDER BY split)"
    record_starts = "IF(open, starts_if_open, starts_if_closed)"
    totals = lines.groupBy("path", "split", "file_size").agg(
        F.expr("sum(quotes) AS quotes"),
        F.expr("sum(octet_length(line) + 1) AS size"),
        *(
            F.max(name).alias(name)
            for name in ("place", "starts_if_closed", "starts_if_open")
        ),
    )
    # A newline-terminated file consists of its lines, one LF each, and an optional 3-byte BOM.
    lacks_final_newline = "file_size - sum(size) OVER (PARTITION BY path) NOT IN (0, 3)"
    return totals.selectExpr(
        "*", f"(sum(quotes) {running_window} - quotes) % 2 = 1 AS open"
    ).selectExpr(
        "path",
        "split",
        "open",
        f"sum({record_starts}) {running_window} - {record_starts} AS earlier_records",
        "IF(split = max(split) OVER (PARTITION BY path), place, NULL) AS last_place",
        f"{lacks_final_newline} AS unended",
    )


def _assign_record_numbers(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    """Assign each line its ``record_no`` and flag lines with malformed quoting."""
    lines_with_offsets = skew_join(lines, split_offsets, ["path", "split"]).selectExpr(
        "*",
        "open <> odd AS continues",
        "(open <> odd) <> (quotes % 2 = 1) AS goes_on",
        "place <=> last_place AS is_last",
        "is_valid_utf8(line) AS readable",
    )
    ends_in_crlf = r"endswith(line, '\r') AND NOT goes_on AND NOT (is_last AND unended)"
    stripped_line = f"IF({ends_in_crlf}, string(substr(binary(line), 1, octet_length(line) - 1)), line)"
    balanced_line = F.expr(
        """concat(IF(continues, '"', ''), line, IF(goes_on, '"', ''))"""
    )
    has_invalid_quoting = F.expr("quotes > 0") & ~is_valid_record(balanced_line)
    return (
        lines_with_offsets.withColumn("line", F.expr(stripped_line))
        # A lone CR on the last line was counted as blank, but without a following LF it is data.
        .withColumn(
            "unseen", F.expr(r"line = '\r' AND is_last AND unended AND NOT continues")
        )
        .filter("line <> '' OR continues")
        .select(
            "path",
            F.expr(
                "earlier_records + IF(open, starts_if_open, starts_if_closed) + int(unseen) - 1 "
                "AS record_no"
            ),
            F.expr("struct(split, place, line) AS part"),
            F.expr("NOT (continues OR goes_on) AS whole"),
            (has_invalid_quoting | F.expr("is_last AND goes_on")).alias("broken"),
            "readable",
        )
    )


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of ``<table>.csv``, ``<table>/*.csv`` and ``<table>.csv/*.csv``.

    Returns ``path``, ``table_name``, the ``positions`` of the file's columns, whether it is
    ``readable`` as UTF-8, and the ``record_no`` and text of each ``record``. Every file, even an
    empty one, yields a record 0, and an unreadable file yields nothing else. Malformed quoting
    yields ``MALFORMED_RECORD``, and the rest of that file is dropped.
    """
    files = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines, metrics = materialize_with_metrics(
        _read_lines(files), splits=F.expr("count_if(place = 1)")
    )

    def prepare_lookup(df: DataFrame) -> DataFrame:
        df = materialize(df)
        return F.broadcast(df) if metrics["splits"] <= MAX_BROADCAST_SPLITS else df

    lines = _assign_record_numbers(lines, prepare_lookup(_compute_split_offsets(lines)))
    summaries = lines.groupBy("path").agg(
        F.expr(
            "max(IF(record_no = 0 AND whole AND NOT broken, part.line, NULL)) AS header"
        ),
        F.expr("bool_and(readable) AS readable"),
        F.expr("min(IF(broken, record_no, NULL)) AS broken_at"),
    )
    file_info = (
        list_scan_paths(files)
        .join(summaries, "path", "left")
        .fillna({"readable": True})
    )
    table_name = F.regexp_extract("path", _TABLE_NAME_PATTERN, 1)
    file_info = prepare_lookup(
        bind_headers(file_info.withColumn("table_name", table_name))
    )
    key_columns = ["path", "table_name", "positions", "readable", "record_no"]
    valid_lines = skew_join(lines.drop("readable"), file_info, "path").filter(
        "readable AND record_no > 0 AND coalesce(record_no < broken_at, true)"
    )
    multiline_record = F.expr(
        r"array_join(sort_array(collect_list(part)).line, '\n') AS record"
    )
    sentinel_numbers = F.expr(
        "explode(IF(readable AND broken_at > 0, array(0L, broken_at), array(0L)))"
    )
    sentinel_rows = file_info.withColumn("record_no", sentinel_numbers)
    return union_all(
        [
            valid_lines.filter("whole").select(
                *key_columns, F.col("part.line").alias("record")
            ),
            valid_lines.filter("NOT whole").groupBy(*key_columns).agg(multiline_record),
            sentinel_rows.select(*key_columns, F.lit(MALFORMED_RECORD).alias("record")),
        ]
    )
