"""Tests for atomic multi-table publishing, snapshots, migrations and incremental updates."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from boutbook.errors import (
    BoutbookError,
    ConcurrentPublishError,
    LoadValidationError,
    MigrationConflictError,
)
from boutbook.plans import derived, maintain
from boutbook.plans.migrate import (
    V1_SCHEMAS,
    migrate,
    read_match_versions,
    get_schema_version,
)
from boutbook.queries import loads, loads_sql
from boutbook.reports.submissions import specialists
from boutbook.schemas import LIVE_SCHEMAS, parse_column_types
from boutbook.sources.catalog import (
    read_live_tables,
    read_table,
    read_snapshot_archive,
    create_trial_store,
)
from boutbook.sources.filesystem import FileSystem
from boutbook.sources.plain import write_and_commit, finalize_commit
from boutbook.sources.scratch import CHECKPOINT_DIR_KEY, new_scratch_path
from boutbook.sources.snapshots import SnapshotFolder
from boutbook.sources.store import TableStore
from tests.support.frames import (
    assert_matches_sql,
    to_multiset,
    make_df,
    live,
    rows,
    snapshot,
)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


def test_failed_write_leaves_previous_version_intact(spark, store):
    store.publish({"one": spark.range(1), "two": spark.range(2)}, {"source": "old"})
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
    with pytest.raises(SparkRuntimeException):
        store.publish({"one": spark.range(5), "two": failing_df}, {"source": "new"})
    current = store.current()
    assert (current.read("one").count(), current.notes) == (1, {"source": "old"})


def test_store_isolates_readers_and_rejects_stale_writers(spark, store):
    first_version = store.publish({"one": spark.range(1), "two": spark.range(2)})
    second_version = store.amend(first_version, {"one": spark.range(3)})
    assert second_version.stored["two"] == first_version.stored["two"]
    assert first_version.read("one").count() == 1
    with pytest.raises(ConcurrentPublishError):
        store.amend(first_version, {"one": spark.range(4)})
    assert store.current() == second_version


def test_copied_store_reads_from_new_location(spark, tmp_path):
    TableStore(spark, f"{tmp_path}/here").publish({"one": spark.range(1)})
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    copied_df = TableStore(spark, f"{tmp_path}/there").current().read("one")
    assert copied_df.count() == 1 and all(
        "/there/" in file for file in copied_df.inputFiles()
    )


def test_reading_unpublished_table_raises(store):
    with pytest.raises(BoutbookError, match="no table 'athlete'"):
        store.current().tables()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and second_path.startswith(
        checkpoint_dir.rstrip("/")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(BoutbookError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=stub_context, conf={}), "x")


def test_reusing_snapshot_name_overwrites_only_that_snapshot(spark, tmp_path):
    folder = SnapshotFolder(spark, str(tmp_path / "snapshots"))
    for name in ("a", "../a"):
        folder.write(name, snapshot(spark, [(1, name)], [("1",)]))
    other_version = folder.store("../a").current()
    folder.write("a", snapshot(spark, [(2, "new")]))
    assert [table.count() for table in folder.read("a")] == [1, 0, 0]
    assert folder.store("../a").current() == other_version
    assert [path.name for path in tmp_path.iterdir()] == ["snapshots"]


@pytest.mark.parametrize("moves", range(4))
def test_commit_interrupted_between_moves_can_be_finalized(
    spark, tmp_path, monkeypatch, moves
):
    def make_writers(content: str) -> dict:
        return dict.fromkeys(
            "ab", lambda path: FileSystem(spark, path).create_text(path, content)
        )

    def read_outputs() -> list[str]:
        return [path.read_text() for path in tmp_path.glob("[ab]")]

    write_and_commit(spark, str(tmp_path), make_writers("old"))
    remaining_moves = [FileSystem.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(FileSystem, "move", lambda *args: remaining_moves.pop()(*args))
        write_and_commit(spark, str(tmp_path), make_writers("new"))
    assert len(set(read_outputs())) <= 1
    assert finalize_commit(spark, str(tmp_path)) and not finalize_commit(
        spark, str(tmp_path)
    )
    assert read_outputs() == ["new", "new"]


def test_strict_migration_stops_before_conflict_and_non_strict_run_resumes(
    spark, store
):
    orphan_urls = [(4, "/x", None), (5, "/x", 9), (6, "/y", 9)]
    rows_by_table = {
        "athlete": [(1, "One"), (2, "Twice"), (3, "None")],
        "url": [(1, "/1", 1), (2, "/2", 2), (3, "/2", 2), *orphan_urls],
        "match": [(1, 2020, "Cup", "DQ")],
    }
    initial_tables = {
        name: make_df(spark, V1_SCHEMAS[name], data)
        for name, data in rows_by_table.items()
    }
    with pytest.raises(MigrationConflictError, match="athlete 2"):
        migrate(store, strict=True, initial_rows=initial_tables)
    assert get_schema_version(store.current()) == 3
    version = migrate(store)
    assert version.number == 4 and "url" not in version.stored
    assert dict(rows(version.read("athlete").select("id", "url"))) == {
        1: "/1",
        2: None,
        3: None,
    }
    assert rows(version.read("match")) == [(1, 2020, "Cup", "DQ", None, None)]
    assert sorted(rows(version.read("url_conflicts"))) == [(2, "/2", 2), (3, "/2", 2)]


def test_migration_round_trip_preserves_all_but_stage_and_weight(spark, awkward_dir):
    store = create_trial_store(spark, awkward_dir)
    original = read_live_tables(spark, awkward_dir)
    (path,) = migrate(store, 1).stored["match"].paths
    assert spark.read.parquet(path).columns == ["id", "year", "competition", "method"]
    restored = migrate(store, 4).tables()
    assert to_multiset(restored.athlete) == to_multiset(original.athlete)
    assert to_multiset(restored.performance) == to_multiset(original.performance)
    assert to_multiset(restored.match) == to_multiset(
        (*match[:4], None, None) for match in rows(original.match)
    )
    assert migrate(store, 0).stored == {}


def test_downgrade_creates_url_row_for_every_athlete(spark, awkward_dir):
    urls = loads.migrate_downgrade(spark, awkward_dir).filter("table_name = 'url'")
    athletes = read_table(spark, awkward_dir, "db_athlete")
    assert to_multiset(urls.select("athlete_id", "url")) == to_multiset(
        athletes.select("id", "url")
    )
    assert sorted(rows(urls.select("url_id"))) == [
        (n + 1,) for n in range(athletes.count())
    ]


def test_match_files_with_different_schema_versions_read_as_one_table(spark, tmp_path):
    path_prefix = f"{tmp_path}/schema_version="
    make_df(spark, "method string, id bigint", [("DQ", 1)]).write.parquet(
        f"{path_prefix}1"
    )
    make_df(spark, "id bigint, weight string", [(2, "")]).write.parquet(
        f"{path_prefix}3"
    )
    assert sorted(rows(read_match_versions(spark, str(tmp_path)))) == [
        (1, None, None, "DQ", None, None, 1),
        (2, None, None, None, None, "", 3),
    ]


def test_maintenance_jobs_are_idempotent(spark, awkward_dir):
    store = create_trial_store(spark, awkward_dir)
    archive = read_snapshot_archive(spark, awkward_dir)
    requests = read_table(spark, awkward_dir, "delete_requests")

    def collect_tables(version):
        return [(table.columns, to_multiset(table)) for table in version.tables()]

    for job in (
        lambda: maintain.apply_deletions(store, requests),
        lambda: maintain.deduplicate_profiles(store),
        lambda: maintain.merge_snapshot_athletes(archive, loads.APRIL, store),
    ):
        assert (
            collect_tables(store.current())
            != collect_tables(job())
            == collect_tables(job())
        )
    id_mapping = rows(store.current().read("folded_ids"))
    assert id_mapping and all(
        duplicate_id < canonical_id for duplicate_id, canonical_id in id_mapping
    )


def test_complete_matches_reports_each_outcome_and_is_idempotent(spark, store):
    athletes = [
        (1, "Ada", "", "/a"),
        (2, "Bo", "", "/b"),
        (3, "Bo", "", "/b"),
        (4, "Cy", "", None),
    ]
    performances = [(1, match_id, "W") for match_id in range(1, 7)] + [
        (1, 0, None),
        (1, 99, "W"),
    ]
    base_version = store.publish(
        live(spark, athletes, [(n,) for n in range(7)], performances).by_name()
    )
    opponents = [
        ("00", "Cy", None),
        ("1", "Bo", "/b"),
        (" 1", "B.", "/b"),
        ("2", "Bo", "/b"),
    ]
    opponents += [
        ("2", "Cy", None),
        ("3", "Ada", "/a"),
        ("4", "Bo", None),
        ("99", "Cy", None),
    ]
    schema = "url string, match_id string, opponent_name string, opponent_url string"
    page_rows = make_df(
        spark, schema, [("/b", "5", "Ada", "/a"), *(("/a", *row) for row in opponents)]
    )
    version = maintain.complete_matches(store, page_rows)
    outcomes = (
        "completed ambiguous self no_athlete not_listed not_listed completed".split()
    )
    expected = [*enumerate(outcomes, 1), (9, "added"), (10, "added")]
    assert sorted(rows(version.read("completions"))) == expected
    inserted_rows = to_multiset(version.read("performance")) - to_multiset(
        base_version.read("performance")
    )
    assert inserted_rows == to_multiset([(9, 4, 0, "D"), (10, 3, 1, "L")])
    assert (
        version.stored["performance"].paths[0]
        == base_version.stored["performance"].paths[0]
    )
    rerun_version = maintain.complete_matches(store, page_rows)
    assert rerun_version.stored["performance"] == version.stored["performance"]


def test_match_merge_resumes_from_first_unmerged_snapshot(spark, awkward_dir):
    store = create_trial_store(spark, awkward_dir)
    archive = read_snapshot_archive(spark, awkward_dir)
    maintain.merge_snapshot_matches(archive, [loads.MARCH, loads.MARCH], store)
    version = maintain.merge_snapshot_matches(archive, loads.FULL_CRAWLS, store)
    assert version.number == 1 + len(loads.FULL_CRAWLS)
    assert to_multiset(maintain.read_matches_with_lineage(version)) == to_multiset(
        loads.upsert_matches(spark, awkward_dir)
    )
    assert version.read("match").columns == list(
        parse_column_types(LIVE_SCHEMAS["match"])
    )
    quarantined_rows = version.read("match_quarantine").collect()
    assert {row.snapshot for row in quarantined_rows} == set(loads.FULL_CRAWLS)
    assert {row.reason for row in quarantined_rows} >= {
        "bad_id",
        "bad_year",
        "conflicting_id",
    }


def test_overwritten_snapshot_is_merged_again(spark, tmp_path, awkward_dir):
    folder = SnapshotFolder(spark, str(tmp_path))
    store = create_trial_store(spark, awkward_dir)
    folder.write("july", snapshot(spark, matches=[("9001", "2003")]))
    for year in ("2001", "2002"):
        folder.write(
            "june", snapshot(spark, [(1, "New")], [("9000", year), ("9001", year)])
        )
        merged_df = maintain.merge_snapshot_matches(
            folder, ["june", "july"], store
        ).read("match")
        assert sorted(rows(merged_df.filter("id IN (9000, 9001)").select("year"))) == [
            (int(year),),
            (2003,),
        ]
    athletes = maintain.merge_snapshot_athletes(folder, "june", store).read("athlete")
    assert athletes.columns == list(parse_column_types(LIVE_SCHEMAS["athlete"]))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_merge_snapshot_preserves_existing_ids_and_assigns_sequential_new_ids(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    store = create_trial_store(spark, data_dir)
    archive = read_snapshot_archive(spark, data_dir)
    max_id = max(rows(store.current().read("performance").select("id")))[0]
    merged_df = loads.union_version_tables(
        maintain.merge_snapshot(archive, loads.MAY, store)
    )
    new_ids = sorted(
        rows(merged_df.select("performance_id").filter(f"performance_id > {max_id}"))
    )
    assert new_ids and new_ids == [(max_id + n,) for n in range(1, len(new_ids) + 1)]
    existing_id_col = F.expr(f"IF(performance_id <= {max_id}, performance_id, NULL)")
    masked_df = merged_df.withColumn("performance_id", existing_id_col)
    assert_matches_sql(masked_df, data_dir, loads_sql.LIVE_TABLES_AFTER_MERGE)

    rerun_version = maintain.merge_snapshot(archive, loads.MAY, store)
    assert to_multiset(loads.union_version_tables(rerun_version)) == to_multiset(
        merged_df
    )
    assert ("null_reference",) in rows(
        rerun_version.read("quarantine").select("reason")
    )
    with pytest.raises(LoadValidationError, match="unknown_snapshot"):
        maintain.merge_snapshot(archive, "absent", store)


def test_erasure_rewrites_only_affected_snapshots_and_is_idempotent(spark, tmp_path):
    folder = SnapshotFolder(spark, str(tmp_path))
    for name, url in (("with", "/ada"), ("without", "/bo")):
        folder.write(
            name, snapshot(spark, [(1, "Ada", "", url)], [("5",)], [("5", 1, "W")])
        )
    athletes = make_df(spark, LIVE_SCHEMAS["athlete"], [(9, "Ada", "", "/ada")])
    requests = make_df(spark, "athlete_id bigint, match_id bigint", [(9, None), (1, 6)])
    assert maintain.erase_from_snapshots(folder, requests, athletes) == ["with"]
    assert maintain.erase_from_snapshots(folder, requests, athletes) == []
    assert [table.count() for table in folder.read("with")] == [0, 1, 0]


def test_store_lists_paths_unreferenced_by_retained_versions(spark, store):
    first_version = store.publish({"one": spark.range(1), "two": spark.range(2)})
    store.amend(first_version, {"one": spark.range(3)})
    uncommitted = store.write("three", spark.range(1))
    assert store.unreferenced_paths() == [
        *first_version.stored["one"].paths,
        *uncommitted.paths,
    ]
    assert store.unreferenced_paths(kept_versions=2) == uncommitted.paths


def test_published_specialists_can_be_read_by_method(spark, medium_dir, store):
    tables = read_live_tables(spark, medium_dir)
    derived.publish_specialists(tables, store)
    for method in ("Armbar", "Points", "Triangle/armbar"):
        stored_rows = to_multiset(derived.read_specialists(store, method))
        assert stored_rows and stored_rows == to_multiset(specialists(tables, method))


def test_match_history_is_partitioned_by_year(spark, awkward_dir, store):
    history = derived.publish_match_history(read_live_tables(spark, awkward_dir), store)
    (path,) = store.current().stored["match_history"].paths
    assert (
        len(list(Path(path).glob("year=*")))
        == history.select("year").distinct().count()
    )
    assert (
        pq.read_table(Path(path, "year=2019")).num_rows
        == history.filter("year = 2019").count()
    )


def test_parse_report_quarantines_each_bad_row(spark, awkward_dir, store):
    version = derived.publish_parse_report(
        read_table(spark, awkward_dir, "athlete_pages"), store
    )
    assert to_multiset(
        version.read("quarantine").groupBy("url").count()
    ) == to_multiset(
        version.read("report").filter("bad_rows > 0").select("url", "bad_rows")
    )
