"""End-to-end tests that run jobs through the CLI."""

from urllib.parse import quote

from boutbook.cli import main
from tests.support.frames import rows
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


def test_pipeline_runs_from_raw_downloads_to_sql_query(spark, tmp_path, capsys):
    tables = {
        "roster_pages": [(1, "/roster", render_roster_page(render_roster_row("/a")))],
        "delete_requests": [(1, START_TIME, None, 2)],
    }
    data_dir = write_data_folder(tmp_path, tables)
    download_dir = tmp_path / "saved"
    record_page = render_record_page(
        *(render_record_row(n, render_opponent_cell("João", "/unread")) for n in (1, 2))
    )
    download_dir.mkdir()
    (download_dir / f"{quote(BASE_URL + '/a', safe='')}.html").write_bytes(
        record_page.encode("utf-16")
    )
    for command in (
        "decode ./saved ./log",
        f"extract {data_dir} ./snapshots --decoded ./log",
        "follow ./snapshots ./live",
        f"complete {data_dir} ./live --decoded ./log",
        f"erase {data_dir} ./snapshots ./live",
    ):
        assert main(command.replace("./", f"{tmp_path}/").split()) == 0
    assert f"{tmp_path}/live/tables/match-" in capsys.readouterr().out
    query = """SELECT name, match_id, result FROM from_cli.performance
               JOIN from_cli.athlete a ON a.id = athlete_id"""
    assert main(["sql", f"{tmp_path}/live", "from_cli", query, f"{tmp_path}/out"]) == 0
    actual = sorted(rows(spark.read.parquet(f"{tmp_path}/out")))
    assert actual == [("First Last", 1, "W"), ("João", 1, "L")]


def test_load_reports_error_for_missing_snapshot(spark, tmp_path, capsys):
    assert main(["load", str(tmp_path), "absent", str(tmp_path / "live")]) == 1
    assert "no finished snapshot 'absent'" in capsys.readouterr().err
