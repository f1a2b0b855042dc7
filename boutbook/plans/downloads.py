"""Decode raw downloads into a download log that a crawl can read."""

from pyspark.sql import DataFrame

from boutbook.functions.charsets import decode_bodies
from boutbook.schemas import INPUT_SCHEMAS, parse_column_types
from boutbook.sources.loose_files import read_saved_downloads
from boutbook.sources.store import TableStore, Version


def decode_downloads(downloads: DataFrame | str, store: TableStore) -> Version:
    """Publish the decoded log as ``athlete_pages`` and decoding failures as ``undecodable``.

    ``downloads`` is either a download log with a binary ``body`` column instead of ``html``, or a
    folder of saved pages. Every fetch stays in the log, with its ``encoding`` and ``error``. An
    undecodable fetch has null ``html``, like any failed download, so a crawl falls back to the
    URL's previous page.
    """
    if isinstance(downloads, str):
        downloads = read_saved_downloads(store.spark, downloads)
    columns = [*parse_column_types(INPUT_SCHEMAS["athlete_pages"]), "encoding", "error"]
    download_log = store.write(
        "athlete_pages", decode_bodies(downloads).select(columns)
    )
    failed = download_log.read(store.spark).filter("error IS NOT NULL")
    report = failed.selectExpr("fetch_id", "url", "encoding", "error AS reason")
    return store.amend(
        store.current(), {"athlete_pages": download_log, "undecodable": report}
    )
