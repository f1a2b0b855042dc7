"""Compare query results against their reference SQL, for every query that has one."""

import pytest

from boutbook.queries import (
    audits,
    audits_sql,
    graph,
    graph_sql,
    loads,
    loads_sql,
    pages,
    pages_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support.frames import assert_matches_sql, build_sql_test_params

REFERENCE_SQL_CASES = [
    *build_sql_test_params(reports, reports_sql),
    *build_sql_test_params(pages, pages_sql),
    *build_sql_test_params(audits, audits_sql),
    *build_sql_test_params(loads, loads_sql),
    *build_sql_test_params(graph, graph_sql),
    *build_sql_test_params(streams, streams_sql),
    *build_sql_test_params(steps, steps_sql),
]


@pytest.mark.parametrize(("query", "sql"), REFERENCE_SQL_CASES)
def test_matches_reference_sql_on_sample_data(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize(("query", "sql"), REFERENCE_SQL_CASES)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
