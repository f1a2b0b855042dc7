"""Tests for snapshot, CSV and database loads, and for exports."""

from itertools import product, zip_longest
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from boutbook.functions.csv_text import MALFORMED_RECORD, split_fields, split_records
from boutbook.operators.csv_records import find_invalid_records, parse_records
from boutbook.queries import audits, loads, loads_sql, steps
from boutbook.reports.records import athlete_records
from boutbook.sources import csv_tables
from boutbook.sources.csv_files import read_csv_records
from boutbook.sources.csv_tables import write_csv_tables
from boutbook.sources.store import TableStore
from tests.support import by_hand
from tests.support.frames import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    to_multiset,
    configured,
    executed_plans,
    make_df,
    live,
    rows,
    get_shuffled_columns,
    snapshot,
    fetch_sql_rows,
)
from tests.support.made_up import EDGE_CASE_STRINGS

ATHLETES = [(1, "Ada", "", "/a"), (2, "", None, None)]
MATCHES = [("010", " 2020 ", "Cup", "N/A"), ("11", "")]
PERFORMANCES = [("10", 1, "W"), ("10", 1, "W"), (None, None, None)]


@pytest.fixture
def target(spark, tmp_path) -> TableStore:
    return TableStore(spark, f"{tmp_path}/live")


class StubSnapshotSource:
    def __init__(
        self, spark, athletes=ATHLETES, matches=MATCHES, performances=PERFORMANCES
    ):
        self.tables = snapshot(spark, athletes, matches, performances)

    def read(self, name):
        return self.tables


def assert_numbered_from_one(combined_df) -> None:
    ids = rows(
        combined_df.filter("table_name = 'performance'").select("performance_id")
    )
    assert sorted(ids) == [(number,) for number in range(1, len(ids) + 1)]


def test_rejected_snapshot_preserves_previous_snapshot(spark, medium_dir):
    loaded_df = loads.load_parquet_snapshot(spark, medium_dir)
    assert rows(loaded_df.select("source").distinct()) == [(loads.APRIL,)]
    assert_numbered_from_one(loaded_df)
    expected_sql = loads_sql.cast_snapshot_sql(loads.APRIL)
    assert_matches_sql(
        loaded_df.drop("source", "performance_id"), medium_dir, expected_sql
    )


def test_live_tables_are_unchanged_when_all_snapshots_are_rejected(spark, awkward_dir):
    expected_sql = f"SELECT *, NULL AS source FROM ({loads_sql.EXPORT_TABLES_CSV})"
    assert_matches_sql(
        loads.load_parquet_snapshot(spark, awkward_dir), awkward_dir, expected_sql
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "name"),
    [
        (loads.load_snapshot_with_quarantine, loads.MAY),
        (loads.load_sql_database, loads.APRIL),
    ],
)
def test_lenient_loads_keep_valid_rows(spark, request, folder, query, name):
    data_dir = request.getfixturevalue(folder)
    loaded_df = query(spark, data_dir)
    assert_numbered_from_one(loaded_df)
    assert_matches_sql(
        loaded_df.drop("performance_id"),
        data_dir,
        loads_sql.validated_snapshot_sql(name),
    )


def write_input_files(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


# These files and the deliberately malformed ones below are synthetic test data.
SAMPLE_CSV_FILES = {
    "athlete.csv": 'id,name,nickname,url\n7,Ada,"",/a\n5,NA,short',
    "match/one.csv": 'method,id,year\r\n\r\n"a,""b""\r\nc",1, 2020\r\n',
    "match/two.csv": "id,method\n2,N/A\n3,\n",
    "match/none.csv": "id\n",
    "performance.csv": "athlete_id,match_id,result\n7,1,W\n5,01,L \n",
}


def test_reads_multiline_csv_across_partitions(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, *generate_all_strings('a,"\r\n', 3), "\n" * 3000]
    records = [
        '{},"{}"'.format(n, text.replace('"', '""')) for n, text in enumerate(texts)
    ]
    folder = write_input_files(
        tmp_path, {"athlete.csv": "\r\n\n".join(["id,name", *records])}
    )
    small_split_conf = {
        "files.maxPartitionBytes": "331",
        "execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(
        spark, {f"spark.sql.{name}": value for name, value in small_split_conf.items()}
    ):
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        actual_df = read_csv_records(spark, folder).filter("record_no > 0")
    assert sorted(rows(actual_df.select("record_no", "record"))) == list(
        enumerate(records, 1)
    )


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    with configured(spark, NO_BROADCAST_CONF), executed_plans(spark) as plans:
        assert (
            len(
                rows(
                    parse_records(
                        read_csv_records(
                            spark, write_input_files(tmp_path, SAMPLE_CSV_FILES)
                        )
                    )
                )
            )
            == 7
        )
    shuffled_columns = " ".join(get_shuffled_columns(*plans))
    assert shuffled_columns and not any(
        f"{column}#" in shuffled_columns for column in ("line", "record", "part")
    )


def test_csv_errors_match_reference_across_input_splits(spark, awkward_dir, tmp_path):
    csv_inputs = fetch_sql_rows(
        awkward_dir, "SELECT table_name, content FROM csv_files"
    )
    csv_inputs += [
        ("athlete", f"id,name\n{text}") for text in generate_all_strings('1,"\r\n', 3)
    ]
    files = {
        f"{table}/{n}.csv": content for n, (table, content) in enumerate(csv_inputs)
    }
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "40",
        "spark.sql.files.openCostInBytes": "0",
    }
    with configured(spark, small_split_conf):
        records_df = read_csv_records(spark, write_input_files(tmp_path, files))
    assert to_multiset(find_invalid_records(parse_records(records_df))) == to_multiset(
        (f"file:{tmp_path}/{name}", *error)
        for name, content in files.items()
        for error in by_hand.find_expected_csv_errors(name.split("/")[0], content)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_csv_errors_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = fetch_sql_rows(data_dir, "SELECT path, table_name, content FROM csv_files")
    expected = [
        (path, *error)
        for path, table, content in files
        for error in by_hand.find_expected_csv_errors(table, content)
    ]
    assert len({reason for *_, reason in expected}) >= 3
    assert to_multiset(audits.csv_bad_records(spark, data_dir)) == to_multiset(expected)


def test_csv_values_match_reference(spark, awkward_dir):
    files = dict(fetch_sql_rows(awkward_dir, "SELECT path, content FROM csv_files"))
    valid_rows = steps.scan_csv(spark, awkward_dir).filter("reason IS NULL").collect()
    assert valid_rows
    for row in valid_rows:
        records = by_hand.parse_csv_records(files[row.path])
        expected = dict(zip_longest(records[0], records[row.record_no]))
        assert {column: row[column] for column in expected} == expected


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_csv_splitting_matches_reference_for_all_short_inputs(spark):
    files_df = make_df(
        spark,
        "content string",
        [(text,) for text in generate_all_strings('a,"\r\n', 6)],
    )
    records_col = F.transform(
        split_records(F.col("content")),
        lambda record: F.when(record != MALFORMED_RECORD, split_fields(record)),
    )
    for content, actual in rows(files_df.select("content", records_col)):
        assert actual == by_hand.parse_csv_records(content), repr(content)


@pytest.mark.parametrize("count", [0, 40])
def test_exported_csv_files_have_header_and_respect_record_limit(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(csv_tables, "RECORDS_PER_FILE", 7)
    df = spark.range(100, numPartitions=4).filter(f"id >= {100 - count}")
    write_csv_tables(spark, str(tmp_path), {"numbers": df})
    files = [
        file.read_text().splitlines() for file in tmp_path.glob("numbers.csv/*.csv")
    ]
    assert files and all(lines[0] == "id" and len(lines) <= 8 for lines in files)
    assert to_multiset(
        (int(line),) for lines in files for line in lines[1:]
    ) == to_multiset(df)
