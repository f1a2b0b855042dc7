"""Test that streaming matches batch results regardless of order, duplicates, batching or restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boutbook.queries import loads, loads_sql, streams, streams_sql
from boutbook.schemas import INPUT_SCHEMAS
from boutbook.sources.catalog import read_table, stream_table
from boutbook.sources.snapshots import SnapshotFolder
from boutbook.sources.store import TableStore
from boutbook.streaming import fetches
from boutbook.streaming.ledger import deduplicate_against_ledger
from boutbook.streaming.notices import start_snapshot_event_loader
from boutbook.streaming.performances import RunningRecords
from tests.support.frames import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    rows,
    snapshot,
)
from tests.support.made_up import START_TIME

NUM_BATCHES = 3


def write_stream_input_file(input_dir: Path, table_name: str, arrow_table) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary path and rename so a running stream never reads a partial file.
    pq.write_table(arrow_table, input_dir / "arriving")
    (input_dir / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    ("job_type", "table", "static", "sql"),
    [
        (fetches.PageRecords, "athlete_pages", [], streams_sql.STREAM_PAGE_RECORDS),
        (fetches.LatestMatches, "athlete_pages", [], streams_sql.STREAM_MATCH_UPSERT),
        (
            fetches.CrawlQueue,
            "athlete_pages",
            ["roster_pages"],
            streams_sql.STREAM_CRAWL_FRONTIER,
        ),
        (fetches.FetchHealth, "athlete_pages", [], streams_sql.STREAM_FETCH_HEALTH),
        (
            fetches.MatchConfirmations,
            "athlete_pages",
            [],
            streams_sql.STREAM_MATCH_CONFIRMATION,
        ),
        (
            RunningRecords,
            "db_performance",
            ["db_athlete", "db_match"],
            streams_sql.STREAM_ATHLETE_RECORDS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_result_after_restarts_and_replays(
    spark, awkward_dir, tmp_path, job_type, table, static, sql
):
    source_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
    static_dfs = [read_table(spark, awkward_dir, name) for name in static]
    for batch_id in range(NUM_BATCHES):
        batch = source_table.take(list(range(batch_id, len(source_table), NUM_BATCHES)))
        write_stream_input_file(tmp_path, table, batch)
        job = job_type(TableStore(spark, f"{tmp_path}/store"), *static_dfs)
        job.catch_up(stream_table(spark, str(tmp_path), table))
        job.on_batch(spark.createDataFrame(batch), batch_id)
    assert not job.table().isEmpty()
    # CrawlQueue makes one extra commit to seed the queue from the roster.
    num_commits = NUM_BATCHES + (job_type is fetches.CrawlQueue)
    assert len(job.store.current().stored[job.result].paths) == num_commits.bit_count()
    assert_matches_sql(job.table(), awkward_dir, sql)


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    source_table = pq.read_table(f"{awkward_dir}/athlete_pages.parquet")
    write_stream_input_file(tmp_path, "athlete_pages", source_table[:50])
    job = fetches.FetchHealth(TableStore(spark, f"{tmp_path}/store"))
    query = job.start(
        stream_table(spark, str(tmp_path), "athlete_pages"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_stream_input_file(tmp_path, "athlete_pages", source_table)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.table(), awkward_dir, streams_sql.STREAM_FETCH_HEALTH)


@pytest.mark.parametrize("job_type", [fetches.FetchHealth, fetches.LatestMatches])
def test_stream_without_input_returns_empty_table(spark, tmp_path, job_type):
    (tmp_path / "athlete_pages.parquet").mkdir()
    job = job_type(TableStore(spark, f"{tmp_path}/store"))
    assert rows(job.catch_up(stream_table(spark, str(tmp_path), "athlete_pages"))) == []


def test_deduplicating_late_row_skips_intermediate_day_partitions(spark, tmp_path):
    def make_fetches_df(*day_offsets: int):
        fetch_rows = [
            (day, "/a", START_TIME + timedelta(days=day)) for day in day_offsets
        ]
        return spark.createDataFrame(
            make_arrow_table(INPUT_SCHEMAS["athlete_pages"], fetch_rows)
        )

    job = fetches.FetchHealth(TableStore(spark, str(tmp_path)))
    job.on_batch(make_fetches_df(0, 5, 9), 0)
    # Corrupt the middle day's partition so the test fails if it is read.
    (middle_day_file,) = sorted(tmp_path.glob("tables/counted-*/day=*"))[1].glob(
        "part-*"
    )
    middle_day_file.write_bytes(b"damaged")
    new_df, ledger_df = deduplicate_against_ledger(
        make_fetches_df(0, 9, 10), ["fetch_id"], job.store.current(), "counted"
    )
    assert rows(new_df.select("fetch_id")) == [(10,)] and len(rows(ledger_df)) == 2


def test_invalid_rows_are_quarantined_once(spark, awkward_dir, tmp_path):
    job = fetches.LatestMatches(TableStore(spark, str(tmp_path)))
    for batch_id in range(2):
        job.on_batch(read_table(spark, awkward_dir, "athlete_pages"), batch_id)
    quarantine = job.read("quarantine")
    assert max(to_multiset(quarantine.select("fetch_id", "row_idx")).values()) == 1
    reasons = {reason for (reason,) in rows(quarantine.select("reason"))}
    assert reasons == {
        "no_tbody",
        "short_row",
        "no_span",
        "no_href",
        "bad_id",
        "bad_year",
    }


def test_snapshot_refresh_publishes_latest_valid_snapshot(spark, medium_dir):
    loaded_df = streams.stream_snapshot_refresh(spark, medium_dir)
    assert rows(loaded_df.select("source").distinct()) == [(loads.APRIL,)]
    expected_sql = loads_sql.cast_snapshot_sql(loads.APRIL)
    assert_matches_sql(
        loaded_df.drop("source", "performance_id"), medium_dir, expected_sql
    )


def test_late_duplicate_and_invalid_events_do_not_replace_live_snapshot(
    spark, tmp_path
):
    folder = SnapshotFolder(spark, f"{tmp_path}/snapshots")
    live_store = TableStore(spark, f"{tmp_path}/live")
    for name, athlete_id in (("old", 1), ("new", 1), ("dangling", 2)):
        folder.write(
            name, snapshot(spark, [(1, name)], [("1",)], [("1", athlete_id, "W")])
        )

    def process_events(*events):
        event_rows = [
            (event_id, name, START_TIME + timedelta(days=day))
            for event_id, name, day in events
        ]
        write_stream_input_file(
            tmp_path,
            "snap_events",
            make_arrow_table(INPUT_SCHEMAS["snap_events"], event_rows),
        )
        stream = stream_table(spark, str(tmp_path), "snap_events")
        start_snapshot_event_loader(stream, folder, live_store).awaitTermination()
        return live_store.current()

    valid_event = (5, "new", 2)
    invalid_event = (6, "dangling", 3)
    first = process_events(valid_event, invalid_event, invalid_event)
    second = process_events(
        valid_event, (4, "old", 2), (7, None, 4), (8, "absent", 4), invalid_event
    )
    assert (
        second.notes["source"] == "new"
        and second.stored["athlete"] == first.stored["athlete"]
    )
    rejected_events = sorted(
        rows(second.read("refused_notices").select("event_id", "reason"))
    )
    assert [
        (event_id, reason.split(": ")[1]) for event_id, reason in rejected_events
    ] == [
        (6, "dangling_references=1"),
        (7, "missing_name=1"),
        (8, "unfinished_snapshot=1"),
    ]
    assert process_events((9, "old", 2)).read("athlete").first().name == "old"
