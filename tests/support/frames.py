"""Helpers for building small DataFrames and comparing results with DuckDB."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from boutbook.schemas import (
    INPUT_SCHEMAS,
    LIVE_SCHEMAS,
    SNAPSHOT_SCHEMAS,
    parse_column_types,
)
from boutbook.session import build_session
from boutbook.tables import Tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def build_local_session(base_dir: Path) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("tests", settings)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list that is filled on exit with the formatted plans of queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_executions(count: int) -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        java_executions = status_store.executionsList().takeRight(count)
        return [java_executions.apply(i) for i in range(java_executions.size())]

    spark.range(1).collect()
    baseline_id = get_latest_executions(1)[0].executionId()
    yield plans
    executions = get_latest_executions(
        get_latest_executions(1)[0].executionId() - baseline_id
    )
    plans += (
        execution.physicalPlanDescription()
        for execution in executions
        if execution.executionId() > baseline_id
    )


def get_shuffled_columns(*plans: str) -> list[str]:
    """Return the input columns of each Exchange in the formatted plans, one string per node."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    column_types = parse_column_types(schema)
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing trailing values with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def _make_tables(spark: SparkSession, schemas: dict[str, str], *table_rows) -> Tables:
    return Tables(
        *(make_df(spark, *table) for table in zip(schemas.values(), table_rows))
    )


def live(spark: SparkSession, athletes=(), matches=(), participants=()) -> Tables:
    """Build live tables, assigning an ID to each (athlete ID, match ID, result) participant row."""
    performances = [
        (row_id, *participant) for row_id, participant in enumerate(participants, 1)
    ]
    return _make_tables(spark, LIVE_SCHEMAS, athletes, matches, performances)


def snapshot(spark: SparkSession, athletes=(), matches=(), performances=()) -> Tables:
    return _make_tables(spark, SNAPSHOT_SCHEMAS, athletes, matches, performances)


def make_tables_from_results(
    spark: SparkSession, results: Sequence[tuple[int, int]]
) -> Tables:
    """Build live tables with one match per (winner, loser) pair."""
    athletes = [
        (i, f"athlete {i}", "", f"/{i}") for i in {i for pair in results for i in pair}
    ]
    matches = [(match_id, 2020, "Cup", "Armbar") for match_id in range(len(results))]
    participants = [
        (athlete_id, match_id, result)
        for match_id, pair in enumerate(results)
        for athlete_id, result in zip(pair, "WL")
    ]
    return live(spark, athletes, matches, participants)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps as naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def to_multiset(result: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(tuple, rows(result) if isinstance(result, DataFrame) else result)
    )


@cache
def duck(data_dir: str):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return duck(data_dir).execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match the DuckDB result, within a floating-point tolerance."""
    cursor = duck(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(df)
    expected = to_multiset(cursor.fetchall())

    def get_non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    unexpected = sorted((actual - expected).elements(), key=get_non_float_key)
    missing = sorted((expected - actual).elements(), key=get_non_float_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        approx_row = [
            pytest.approx(v, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"


def build_sql_test_params(query_module, sql_module) -> list:
    """Build a (query, SQL) pytest parameter for each query with reference SQL in ``sql_module``."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]
