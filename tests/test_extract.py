"""Tests for extraction and crawling. The athletes and pages defined here are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from boutbook.errors import (
    LoadValidationError,
    MalformedRowsError,
    ConvergenceError,
    IncompleteSnapshotError,
)
from boutbook.operators import crawl, extraction, levels
from boutbook.plans import extract
from boutbook.plans.extract import (
    SiteCrawl,
    StoredSite,
    extract_plain,
    extract_snapshot,
)
from boutbook.plans.refresh import refresh
from boutbook.queries import graph, graph_sql, pages, pages_sql, steps, steps_sql
from boutbook.queries.common_sql import valid_rows_ctes, records
from boutbook.schemas import INPUT_SCHEMAS
from boutbook.sources.loose_files import read_html_files
from boutbook.sources.snapshots import ParquetSnapshots, SnapshotFolder
from boutbook.sources.store import TableStore
from tests.support import by_hand
from tests.support.frames import assert_matches_sql, to_multiset, make_df, rows
from tests.support.made_up import (
    BASE_URL,
    START_TIME,
    render_opponent_cell,
    render_record_page,
    render_record_row,
    render_roster_page,
    render_roster_row,
    write_data_folder,
)


def make_site(spark, roster_rows: list[str], profiles: dict[str, str]) -> StoredSite:
    fetches = [
        (n, BASE_URL + href, START_TIME, 200, profiles[href])
        for n, href in enumerate(profiles)
    ]
    return StoredSite(
        make_df(
            spark,
            INPUT_SCHEMAS["roster_pages"],
            [(1, "/roster", render_roster_page(*roster_rows))],
        ),
        make_df(spark, INPUT_SCHEMAS["athlete_pages"], fetches),
    )


def make_cyclic_site(spark, num_pages: int) -> StoredSite:
    """Build a site where each page links to the next and the last links back to the first."""
    profiles = {
        f"/{n}": render_record_page(
            render_record_row(
                n, render_opponent_cell("Next", f"/{(n + 1) % num_pages}")
            )
        )
        for n in range(num_pages)
    }
    return make_site(spark, [render_roster_row("/0")], profiles)


def assert_tables_equal(tables, expected: by_hand.CrawlResult) -> None:
    assert to_multiset(tables.athlete) == to_multiset(
        athlete[:4] for athlete in expected.athletes
    )
    assert to_multiset(tables.match) == to_multiset(expected.matches)
    assert to_multiset(tables.performance) == to_multiset(expected.performances)


def test_inverse_results_are_added_only_for_unlinked_opponents(spark, tmp_path):
    record_page = render_record_page(
        render_record_row(11, render_opponent_cell("Ona Brel"), "L"),
        render_record_row(12, render_opponent_cell("n/A"), "NC"),
        render_record_row(13, render_opponent_cell("Ona Brel", "/missing"), "L"),
    )
    roster = [
        render_roster_row("/a", "Ada  ", "Vik"),
        render_roster_row("/b", "Bo", "Lund", "Owl", "Team"),
    ]
    profiles = {
        "/a": "<!doctype html></html>",
        "/b": record_page,
        "/unreached": record_page,
    }
    site = make_site(spark, roster, profiles)
    tables, quarantine = SiteCrawl(site, str(tmp_path)).extract(strict=True)
    assert sorted(rows(tables.athlete)) == [
        (1, "Ada  Vik", "", f"{BASE_URL}/a"),
        (2, "Bo Lund", "Owl", f"{BASE_URL}/b"),
        (3, "Ona Brel", "", ""),
        (4, "Unknown", "", ""),
        (5, "Ona Brel", "", f"{BASE_URL}/missing"),
    ]
    assert sorted(rows(tables.match))[0] == (
        "11",
        "2020",
        "Mat & Belt",
        "Armbar",
        "F",
        "76KG",
    )
    assert sorted(rows(tables.performance)) == [
        ("11", 2, "L"),
        ("11", 3, "W"),
        ("12", 2, "NC"),
        ("12", 4, "D"),
        ("13", 2, "L"),
    ]
    assert quarantine.isEmpty()


def test_match_rows_supports_custom_site_config(spark):
    html = render_record_page(
        render_record_row(1, render_opponent_cell("X", "/x"))
    ).replace("table table-striped ", "")
    site_config = extraction.SiteConfig("https://example.net", "sort_table")
    actual = extraction.match_rows(
        make_df(spark, "url string, html string", [("u", html)]), site_config
    )
    assert actual.first().opponent_url == "https://example.net/x"


@pytest.mark.parametrize("query", [pages.extract_roster, pages.extract_match_rows])
def test_strict_extraction_fails_on_malformed_row(spark, awkward_dir, query):
    with pytest.raises(MalformedRowsError, match="error"):
        query(spark, awkward_dir, strict=True)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_resolve_opponents_matches_reference_crawl(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = by_hand.run_reference_crawl(data_dir)
    expected_rows = [
        (*athlete, expected.sightings[athlete[0]]) for athlete in expected.athletes
    ]
    assert to_multiset(pages.resolve_opponents(spark, data_dir)) == to_multiset(
        expected_rows
    )


@pytest.mark.parametrize("cap", [None, 0, 2, 9, 25])
def test_snapshot_and_quarantine_match_reference_crawl(
    spark, awkward_dir, tmp_path, cap
):
    snapshots = SnapshotFolder(spark, str(tmp_path))
    site = pages.read_stored_site(spark, awkward_dir)
    name = extract_snapshot(site, snapshots, cap=cap, run_date=date(2025, 7, 8))
    expected = by_hand.run_reference_crawl(awkward_dir, cap)
    assert name == "2025-07-08"
    assert_tables_equal(snapshots.read(name), expected)
    assert to_multiset(
        snapshots.store(name).current().read("quarantine")
    ) == to_multiset(expected.malformed)


def test_capped_snapshot_limit_is_based_on_roster_size(spark, small_dir):
    roster_size = len(by_hand.run_reference_crawl(small_dir, cap=0).athletes)
    expected = by_hand.run_reference_crawl(small_dir, cap=int(roster_size * 1.5))
    performances = pages.extract_capped_snapshot(spark, small_dir).filter(
        "table_name = 'performance'"
    )
    assert to_multiset(
        performances.select("match_id", "athlete_id", "result")
    ) == to_multiset(expected.performances)


def test_csv_records_match_expected_text(spark, awkward_dir):
    def format_csv_row(row: tuple, force_quote_from: int) -> str:
        quoted = ['"' + str(value).replace('"', '""') + '"' for value in row]
        minimally_quoted = [
            q if set(str(v)) & set(',"\r\n') else str(v)
            for v, q in zip(row[:force_quote_from], quoted)
        ]
        return ",".join(minimally_quoted + quoted[force_quote_from:])

    reference = by_hand.run_reference_crawl(awkward_dir)
    expected = [
        ("athlete", format_csv_row(athlete[:4], 1)) for athlete in reference.athletes
    ]
    expected += [("match", format_csv_row(match, 2)) for match in reference.matches]
    expected += [
        ("performance", format_csv_row(performance, 2))
        for performance in reference.performances
    ]
    assert to_multiset(pages.extract_site_csv(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_extract_plain_rerun_overwrites_previous_output(spark, tmp_path):
    snapshots = ParquetSnapshots(spark, f"{tmp_path}/parquet")
    csv_dir = f"{tmp_path}/csv"
    extract_plain(make_cyclic_site(spark, 2), snapshots, "july", csv_dir)
    snapshots.write("june", snapshots.read("july"))
    extract_plain(
        make_site(spark, [render_roster_row("/new"), "<tr><td></tr>"], {}),
        snapshots,
        "july",
        csv_dir,
    )

    csv_lines = [
        (file.parent.name, line)
        for file in tmp_path.glob("csv/*.csv/*.csv")
        for line in file.read_text().splitlines()[1:]
    ]
    assert csv_lines == [("athlete.csv", f'1,"First Last","","{BASE_URL}/new"')]
    assert pq.read_table(tmp_path / "parquet/july/athlete.parquet")[
        "id"
    ].to_pylist() == [1]
    assert pq.read_table(f"{csv_dir}/quarantine.parquet")["reason"].to_pylist() == [
        "short_row"
    ]
    assert snapshots.read("june").athlete.count() == 2
    (archived_path,) = tmp_path.glob("parquet/july/_earlier/*/athlete.parquet")
    assert pq.read_table(archived_path).num_rows == 2


def test_capped_crawl_parses_only_visited_pages(spark, tmp_path):
    capped_crawl = SiteCrawl(make_cyclic_site(spark, 5), str(tmp_path), cap=2)
    assert capped_crawl.athletes().athletes.count() == 3
    assert sorted(rows(capped_crawl.records().select("url"))) == [
        (f"{BASE_URL}/0",),
        (f"{BASE_URL}/1",),
    ]


def test_crawl_fails_at_max_rounds_and_resumes_from_checkpoint(spark, tmp_path):
    with pytest.raises(ConvergenceError):
        SiteCrawl(make_cyclic_site(spark, 5), str(tmp_path)).urls(max_rounds=2)
    checkpoint_paths = set(tmp_path.glob("*/tables/*"))
    crawled_urls = SiteCrawl(make_cyclic_site(spark, 5), str(tmp_path)).urls(
        max_rounds=4
    )
    assert sorted(rows(crawled_urls)) == [(f"{BASE_URL}/{n}", n) for n in range(5)]
    assert len(set(tmp_path.glob("*/tables/*")) - checkpoint_paths) == 2


def test_crawl_restarts_when_site_changes(spark, tmp_path):
    assert SiteCrawl(make_cyclic_site(spark, 1), str(tmp_path)).urls().count() == 1
    assert SiteCrawl(make_cyclic_site(spark, 2), str(tmp_path)).urls().count() == 2


def test_link_pruning_does_not_change_results(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(levels, "LEVELS_PER_PRUNING", 1)
    monkeypatch.setattr(levels, "MAX_BROADCAST_FRONTIER", 0)
    monkeypatch.setattr(crawl, "LEVELS_PER_TRAIL", 1)
    actual = pages.resolve_opponents(spark, awkward_dir).drop("sightings")
    assert to_multiset(actual) == to_multiset(
        by_hand.run_reference_crawl(awkward_dir).athletes
    )
    for query, sql in (
        (pages.crawl_closure, pages_sql.CRAWL_CLOSURE),
        (graph.win_chain_distance, graph_sql.WIN_CHAIN_DISTANCE),
    ):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_interrupted_extract_leaves_snapshot_incomplete_until_rerun(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError

    site = make_cyclic_site(spark, 2)
    snapshots = SnapshotFolder(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(extract, "site_tables", raise_connection_error)
        extract_snapshot(site, snapshots, "july")
    with pytest.raises(IncompleteSnapshotError):
        snapshots.read("july")
    extract_snapshot(site, snapshots, "july")
    assert sorted(rows(snapshots.read("july").performance)) == [
        ("0", 1, "W"),
        ("1", 2, "W"),
    ]


def test_monthly_report_covers_valid_crawled_rows(spark, medium_dir, tmp_path):
    reference = by_hand.run_reference_crawl(medium_dir)
    tables = {
        "snap_athlete": [("july", *athlete[:4]) for athlete in reference.athletes],
        "snap_match": [("july", *match) for match in reference.matches],
        "snap_performance": [
            ("july", *performance) for performance in reference.performances
        ],
    }
    expected_sql = (
        f"WITH {valid_rows_ctes('july')} SELECT * EXCLUDE (url) FROM {records('ok_')}"
    )
    report = pages.monthly_refresh(spark, medium_dir)
    assert_matches_sql(report, write_data_folder(tmp_path, tables), expected_sql)


def test_strict_refresh_rejects_duplicate_ids_and_rerun_reuses_snapshot(
    spark, tmp_path
):
    opponent = render_opponent_cell("Rival")
    conflicting_rows = (
        render_record_row(2, opponent, year=year) for year in ("2020", "1999")
    )
    record_page = render_record_page(render_record_row(1, opponent), *conflicting_rows)
    site = make_site(spark, [render_roster_row("/a")], {"/a": record_page})
    snapshots = SnapshotFolder(spark, f"{tmp_path}/s")
    live = TableStore(spark, f"{tmp_path}/live")
    with pytest.raises(LoadValidationError, match="duplicate_ids=2"):
        refresh(site, snapshots, live, date(2025, 7, 8), strict=True)
    assert not live.current().exists
    report = refresh(make_site(spark, [], {}), snapshots, live, date(2025, 7, 8))
    assert rows(report) == [("First Last", 1, 1, 1, 1, 100.0, 100.0)]


def test_strict_refresh_rejects_malformed_pages_and_preserves_live_tables(
    spark, tmp_path
):
    record_page = render_record_page(
        render_record_row(1, render_opponent_cell("Rival")), "<tr><td>short</td></tr>"
    )
    site = make_site(spark, [render_roster_row("/a")], {"/a": record_page})
    snapshots = SnapshotFolder(spark, f"{tmp_path}/s")
    live = TableStore(spark, f"{tmp_path}/live")
    initial_version = live.publish({"athlete": spark.range(3)})
    # The second attempt reuses the completed snapshot.
    for _ in range(2):
        with pytest.raises(LoadValidationError, match="short_row=1"):
            refresh(site, snapshots, live, date(2025, 7, 8), strict=True)
    assert live.current() == initial_version


def test_page_owner_ids_match_reference_crawl(spark, awkward_dir):
    actual = steps.split_match_performance(spark, awkward_dir)
    without_ids = actual.drop("athlete_id").distinct()
    assert_matches_sql(without_ids, awkward_dir, steps_sql.MATCHES_AND_OWNERS_RESULTS)
    reference = by_hand.run_reference_crawl(awkward_dir)
    ids_with_profile = {athlete[0] for athlete in reference.athletes if athlete[3]}
    owner_performances = actual.filter("athlete_id IS NOT NULL").select(
        "match_id", "athlete_id", "result"
    )
    assert to_multiset(owner_performances) == to_multiset(
        row for row in reference.performances if row[1] in ids_with_profile
    )


def test_read_html_files_reads_full_content_including_empty_files(spark, tmp_path):
    contents = {1: "", 2: " a\r\nb\n", 3: " a\r\nb\n", -4: "\N{BYTE ORDER MARK}Zoë"}
    html_dir = tmp_path / "saved pagés 100%"
    html_dir.mkdir()
    for page_no, html in contents.items():
        (html_dir / f"{page_no}.html").write_bytes(html.encode())
    (html_dir / "notes.txt").write_text("not a page")
    expected = [
        (page_no, html, len(html.encode())) for page_no, html in contents.items()
    ]
    actual = read_html_files(spark, str(html_dir), "utf-8")
    assert to_multiset(actual.select("page_no", "html", "n_bytes")) == to_multiset(
        expected
    )
