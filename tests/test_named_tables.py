"""Tests for registering the live tables in the SQL catalog."""

from uuid import uuid4

import pytest

from boutbook.errors import BoutbookError
from boutbook.plans.maintain import apply_deletions
from boutbook.plans.migrate import migrate
from boutbook.schemas import LIVE_SCHEMAS
from boutbook.sources import buckets
from boutbook.sources.named_tables import CatalogTableStore
from boutbook.sources.rewrites import revise_table
from tests.support.frames import rows


@pytest.fixture
def club() -> str:
    return f"club_{uuid4().hex}"


def get_table_schemas(spark, namespace: str) -> dict[str, dict[str, str]]:
    names = (
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    )
    return {name: dict(spark.table(f"{namespace}.{name}").dtypes) for name in names}


def get_row_counts(spark, namespace: str) -> list[int]:
    return [spark.table(f"{namespace}.{name}").count() for name in LIVE_SCHEMAS]


def test_does_not_overwrite_table_not_owned_by_store(spark, tmp_path, club):
    spark.sql(f"CREATE NAMESPACE {club}")
    spark.range(3).write.saveAsTable(f"{club}.athlete")
    with pytest.raises(BoutbookError, match="athlete exists"):
        CatalogTableStore(spark, str(tmp_path), club)
    assert spark.table(f"{club}.athlete").count() == 3
