"""Tests for the streaming loader, which shares only a snapshot directory with the extract jobs."""

import pytest
from boutbook.plans.extract import extract_snapshot
from boutbook.sources.snapshots import ParquetSnapshots, SnapshotFolder
from boutbook.sources.store import TableStore
from boutbook.streaming import notices
from boutbook.streaming.notices import start_extract_loader, get_loaded_snapshots
from tests.support.frames import rows, snapshot
from tests.test_extract import make_cyclic_site


@pytest.fixture
def live(spark, tmp_path) -> TableStore:
    return TableStore(spark, f"{tmp_path}/live")


def run_loader(snapshots, live: TableStore, **options) -> list[str]:
    start_extract_loader(snapshots, live, **options).awaitTermination()
    return get_loaded_snapshots(live.current())


def make_single_match_snapshot(spark, winner_name: str, athlete_id: int = 1):
    return snapshot(spark, [(1, winner_name)], [("1",)], [("1", athlete_id, "W")])


def test_latest_completed_snapshot_is_live_after_restarts(
    spark, tmp_path, live, monkeypatch
):
    snapshots = SnapshotFolder(spark, f"{tmp_path}/snapshots")
    original_write = TableStore.write
    assert run_loader(snapshots, live) == []
    extract_snapshot(make_cyclic_site(spark, 1), snapshots, "z/first*")
    assert run_loader(snapshots, live) == ["z/first*"]
    extract_snapshot(make_cyclic_site(spark, 2), snapshots, "second")

    def fail_on_performance_write(store, name, *args, **kwargs):
        if name == "performance":
            raise ConnectionError
        return original_write(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "write", fail_on_performance_write)
        extract_snapshot(make_cyclic_site(spark, 1), snapshots, "unfinished")
    for _ in range(2):
        assert run_loader(snapshots, live) == ["z/first*", "second"]
    version = live.current()
    assert (version.number, version.notes["source"]) == (2, "second")
    assert sorted(rows(version.read("performance").drop("id"))) == [
        (1, 0, "W"),
        (2, 1, "W"),
    ]


@pytest.mark.parametrize("kind", [SnapshotFolder, ParquetSnapshots])
def test_loader_quarantines_invalid_rows_and_loads_empty_rerun(
    spark, tmp_path, live, kind
):
    snapshots = kind(spark, f"{tmp_path}/snapshots")
    snapshots.write("july", make_single_match_snapshot(spark, "Ada", athlete_id=9))
    assert (
        run_loader(snapshots, TableStore(spark, f"{tmp_path}/strict"), lenient=False)
        == []
    )
    assert run_loader(snapshots, live) == ["july"]
    assert rows(live.current().read("quarantine").select("reason")) == [
        ("missing_athlete",)
    ]
    snapshots.write("july", snapshot(spark))
    assert run_loader(snapshots, live) == ["july", "july"]
    assert [rows(table) for table in live.current().tables()] == [[], [], []]


def test_batch_replay_is_idempotent(spark, tmp_path, live, monkeypatch):
    snapshots = SnapshotFolder(spark, f"{tmp_path}/snapshots")
    original_apply = notices.apply_notices
    snapshots.write("july", make_single_match_snapshot(spark, "Ada"))

    def fail_before_commit(*args):
        original_apply(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ConnectionError"
    ):
        patch.setattr(notices, "apply_notices", fail_before_commit)
        run_loader(snapshots, live)
    assert run_loader(snapshots, live) == ["july"] and live.current().number == 1
