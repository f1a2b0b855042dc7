"""Bucketed tables and file-level updates: which data is scanned, shuffled and rewritten.

Some tests deliberately corrupt files to verify that a job does not read them.
"""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boutbook.operators.removal import DeletionFilter
from boutbook.plans import maintain
from boutbook.plans.extract import SiteCrawl, extract_snapshot
from boutbook.queries.pages import read_stored_site
from boutbook.reports.records import athlete_records
from boutbook.schemas import INPUT_SCHEMAS, LIVE_SCHEMAS
from boutbook.sources import buckets, page_shelf, rewrites
from boutbook.sources.page_shelf import PageShelf
from boutbook.sources.rewrites import revise_table
from boutbook.sources.snapshots import SnapshotArchive, SnapshotFolder
from boutbook.sources.store import TableStore
from boutbook.tables import Tables
from tests.support import by_hand
from tests.support.frames import (
    NO_BROADCAST_CONF,
    make_arrow_table,
    to_multiset,
    configured,
    executed_plans,
    make_df,
    rows,
    get_shuffled_columns,
)
from tests.support.made_up import BASE_URL
from tests.test_extract import assert_tables_equal, make_cyclic_site
from tests.test_load import StubSnapshotSource

REQUESTS_SCHEMA = "athlete_id bigint, match_id bigint"


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, f"{tmp_path}/it's 100% live")


def data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))


def holders(files: set[Path], column: str, values: set) -> set[Path]:
    return {
        file for file in files if values & set(pq.read_table(file)[column].to_pylist())
    }


def corrupt_files(files) -> None:
    for file in files:
        Path(file).write_bytes(b"damaged")


def make_snapshot_source(spark, num_matches: int = 40) -> StubSnapshotSource:
    """Build a snapshot source in which athlete 1 beats athlete 2 in every match."""
    performances = [
        (str(n), athlete_id, " WL"[athlete_id])
        for n in range(num_matches)
        for athlete_id in (1, 2)
    ]
    athletes = [(1, "Ada", "", "/a"), (2, "Bo", "", "/b")]
    return StubSnapshotSource(
        spark, athletes, [(str(n), "2020") for n in range(num_matches)], performances
    )


def test_capped_crawl_reads_only_files_containing_requested_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(page_shelf, "PAGES_PER_BUCKET", 3)
    site = make_cyclic_site(spark, 45)
    snapshots = SnapshotFolder(spark, str(tmp_path))
    extract_snapshot(site, snapshots, "first", cap=0)
    page_files = data_files(tmp_path / "_pages")
    required_files = holders(page_files, "url", {f"{BASE_URL}/0", f"{BASE_URL}/1"})
    assert len(required_files) <= 2 and len(page_files) >= 10
    corrupt_files(page_files - required_files)
    extract_snapshot(site, snapshots, "second", cap=2)
    assert sorted(rows(snapshots.read("second").performance)) == [
        ("0", 1, "W"),
        ("1", 2, "W"),
    ]
    assert data_files(tmp_path / "_pages") == page_files


def test_large_frontier_join_does_not_shuffle_stored_pages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(page_shelf, "PAGES_PER_BUCKET", 7)
    monkeypatch.setattr(page_shelf, "MAX_BROADCAST_URLS", 0)
    site = read_stored_site(spark, awkward_dir)
    snapshots = SnapshotFolder(spark, str(tmp_path))
    PageShelf.stock(site.fetches, TableStore(spark, f"{tmp_path}/_pages/shelved"))
    with configured(spark, NO_BROADCAST_CONF), executed_plans(spark) as plans:
        extract_snapshot(site, snapshots, "trial", cap=9)
    assert_tables_equal(
        snapshots.read("trial"), by_hand.run_reference_crawl(awkward_dir, 9)
    )
    html_shuffles = [
        columns for columns in get_shuffled_columns(*plans) if "html#" in columns
    ]
    assert all("page_no#" in columns for columns in html_shuffles)


def test_page_store_stays_in_sync_with_fetch_log(spark, store):
    urls_df = make_df(
        spark,
        "url string",
        [(f"{BASE_URL}/2",), (f"{BASE_URL}/2",), ("/absent",), (None,)],
    )
    for num_pages, expected in (
        (2, []),
        (3, [(f"{BASE_URL}/2",)]),
        (3, [(f"{BASE_URL}/2",)]),
    ):
        page_store = PageShelf.stock(make_cyclic_site(spark, num_pages).fetches, store)
        assert rows(page_store.pages(urls_df).select("url")) == expected
    assert store.current().number == 2


def make_fetch_rows(fetches: list[tuple]) -> list[tuple]:
    """Build fetch log rows from (id, url, day of month, html) tuples."""
    return [
        (fetch_id, url, datetime(2025, 7, day), 200, html)
        for fetch_id, url, day, html in fetches
    ]


def compute_expected_latest_pages(fetches: list[tuple]) -> list[tuple]:
    sorted_fetches = sorted(fetches, key=lambda fetch: (fetch[2], fetch[0]))
    return list(
        {url: html for _, url, _, html in sorted_fetches if html is not None}.items()
    )


INITIAL_FETCHES = [(n, f"/{n}", 10, f"first {n}") for n in range(10, 20)]
INCREMENTAL_FETCHES = {
    "greater ids": [
        (20, "/10", 11, "newer"),
        (21, "/11", 9, "came late"),
        (22, "/12", 11, None),
        (23, "/13", 10, "tied in time"),
        *[(24, "/new", 1, "")] * 2,
    ],
    "later times": [(3, "/10", 11, "newer"), (30, "/new", 12, "new")],
}


@pytest.mark.parametrize("broadcast_urls", [0, 100])
@pytest.mark.parametrize("later", INCREMENTAL_FETCHES.values(), ids=INCREMENTAL_FETCHES)
def test_incremental_update_writes_only_new_fetches(
    spark, store, tmp_path, monkeypatch, later, broadcast_urls
):
    monkeypatch.setattr(page_shelf, "MAX_BROADCAST_URLS", broadcast_urls)
    schema = INPUT_SCHEMAS["athlete_pages"]
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for batch_no, fetches in enumerate((INITIAL_FETCHES, later)):
        pq.write_table(
            make_arrow_table(schema, make_fetch_rows(fetches)),
            log_dir / f"{batch_no}.parquet",
        )
        files_before = data_files(store.root)
        with executed_plans(spark) as plans:
            page_store = PageShelf.stock(
                spark.read.schema(schema).parquet(str(log_dir)), store
            )
    new_files = data_files(store.root) - files_before
    assert new_files and not holders(
        new_files, "fetch_id", {fetch_id for fetch_id, *_ in INITIAL_FETCHES}
    )
    assert any("GreaterThan(fetch" in plan for plan in plans)

    expected = compute_expected_latest_pages(INITIAL_FETCHES + later)
    urls_df = make_df(spark, "url string", expected)
    with configured(spark, NO_BROADCAST_CONF), executed_plans(spark) as plans:
        for pages_df in (page_store.all_pages(), page_store.pages(urls_df)):
            assert to_multiset(pages_df.select("url", "html")) == to_multiset(expected)
    shuffled_columns = set(
        re.findall(r"(\w+)#", " ".join(get_shuffled_columns(*plans)))
    )
    assert shuffled_columns <= {"url", "_groupingexpression", "count"}


def test_page_store_rebuilds_when_history_changes_or_layer_limit_is_exceeded(
    spark, store, monkeypatch
):
    monkeypatch.setattr(page_shelf, "MAX_LAYERS", 2)
    truncated_fetches, (newer_fetch, late_fetch, *_) = (
        INITIAL_FETCHES[1:],
        INCREMENTAL_FETCHES["greater ids"],
    )
    steps = [
        ([], 1),
        (INITIAL_FETCHES, 1),
        ([*INITIAL_FETCHES, newer_fetch], 2),
        ([*INITIAL_FETCHES, newer_fetch, late_fetch], 1),
        ([*truncated_fetches, late_fetch, (40, "/late", 20, "x")], 1),
        (
            [
                *truncated_fetches,
                late_fetch,
                (40, "/late", 20, "x"),
                (1, "/filled in", 2, "y"),
            ],
            1,
        ),
    ]
    for fetches, expected_layers in steps:
        log_df = make_df(
            spark, INPUT_SCHEMAS["athlete_pages"], make_fetch_rows(fetches)
        )
        page_store = PageShelf.stock(log_df, store)
        assert len(page_store.table.paths) == expected_layers
        assert to_multiset(page_store.all_pages().select("url", "html")) == to_multiset(
            compute_expected_latest_pages(fetches)
        )


@pytest.mark.parametrize("walk", [SiteCrawl.urls, SiteCrawl.athletes])
def test_crawl_never_shuffles_or_broadcasts_visited_set(spark, tmp_path, walk):
    with executed_plans(spark) as plans:
        walk(SiteCrawl(make_cyclic_site(spark, 3), str(tmp_path)))
    lookup_plans = [plan for plan in plans if "visited#" in plan]
    assert len(lookup_plans) == 3
    # Spark disables a bucketed scan whenever an exchange follows it.
    assert all(
        "Bucketed: true" in plan and "Bucketed: false" not in plan
        for plan in lookup_plans
    )


def test_table_is_compacted_when_superseded_file_limit_is_exceeded(
    spark, store, monkeypatch
):
    monkeypatch.setattr(rewrites, "MAX_SUPERSEDED_FILES", 2)
    table = store.write("numbers", spark.range(0, 40, 1, 4))
    layouts = []
    for deleted_id in (5, 6, 25):
        table = revise_table(
            store,
            "numbers",
            table,
            DeletionFilter([spark.range(deleted_id, deleted_id + 1)]),
        )
        layouts.append((len(table.paths), len(table.superseded)))
    assert layouts == [(2, 1), (3, 2), (1, 0)]
    assert to_multiset(table.read(spark)) == to_multiset(
        (n,) for n in range(40) if n not in (5, 6, 25)
    )


def test_unreferenced_paths_match_superseded_paths_of_unpacked_snapshots(
    spark, tmp_path
):
    rows_by_table = {
        "snap_athlete": [(name, 1, "Ada", "", f"/{name}") for name in "abc"],
        "snap_match": [(name, "5") for name in "abc"],
        "snap_performance": [(name, "5", 1, "W") for name in "abc"],
    }
    archive = Tables(
        *(
            make_df(spark, INPUT_SCHEMAS[name], rows_by_table[name])
            for name in rows_by_table
        )
    )
    folder = SnapshotFolder(spark, str(tmp_path))
    folder.unpack(SnapshotArchive(archive))
    assert folder.unreferenced_paths() == []

    athletes_df = make_df(spark, LIVE_SCHEMAS["athlete"], [(9, "Ada", "", "/a")])
    maintain.erase_from_snapshots(
        folder, make_df(spark, REQUESTS_SCHEMA, [(9, None)]), athletes_df
    )
    folder.write("b", folder.read("c"))
    erased_files = set(tmp_path.glob("unpacked/tables/[ap]*/part=x61/part-*"))
    replaced_partitions = set(tmp_path.glob("unpacked/tables/*/part=x62"))
    assert folder.unreferenced_paths() == sorted(
        f"file:{path}" for path in erased_files | replaced_partitions
    )
    assert TableStore(spark, f"{tmp_path}/unpacked").unreferenced_paths() == []
    corrupt_files(erased_files.union(*map(data_files, replaced_partitions)))
    row_counts = {
        name: [len(rows(table)) for table in folder.read(name)] for name in "abc"
    }
    assert row_counts == {"a": [0, 1, 0], "b": [1, 1, 1], "c": [1, 1, 1]}
