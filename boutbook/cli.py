"""Run a job from the command line: ``python -m boutbook <job> ...``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from boutbook.errors import BoutbookError
from boutbook.operators.extraction import SiteConfig
from boutbook.plans import downloads, extract, load, maintain, migrate, refresh
from boutbook.reports import charts, records, submissions
from boutbook.session import build_session
from boutbook.sources.catalog import read_table
from boutbook.sources.csv_tables import write_csv_tables
from boutbook.sources.database import Database
from boutbook.sources.named_tables import CatalogTableStore
from boutbook.sources.plain import finalize_commit
from boutbook.sources.snapshots import (
    ParquetSnapshots,
    SnapshotFolder,
    resolve_snapshot_name,
)
from boutbook.sources.store import TableStore
from boutbook.streaming.notices import start_extract_loader

_REPORTS = {
    "records": lambda tables, args: records.athlete_records(tables, args.strict),
    "chart": lambda tables, args: charts.build_chart_points(tables),
    "specialists": lambda tables, args: submissions.specialists(
        tables, args.method, args.strict
    ),
    "frequency": lambda tables, args: submissions.finish_frequency(
        tables.match, args.strict
    ),
}


def _site(spark: SparkSession, args: Namespace) -> extract.StoredSite:
    roster_pages = read_table(spark, args.pages, "roster_pages")
    if args.decoded:
        athlete_pages = TableStore(spark, args.decoded).current().read("athlete_pages")
    else:
        athlete_pages = read_table(spark, args.pages, "athlete_pages")
    return extract.StoredSite(roster_pages, athlete_pages, SiteConfig(args.base_url))


def _get_live_store(
    spark: SparkSession, args: Namespace, root: str | None = None
) -> TableStore:
    root = root or args.live
    return (
        CatalogTableStore(spark, root, args.namespace)
        if args.namespace
        else TableStore(spark, root)
    )


def _get_snapshot_store(
    spark: SparkSession, args: Namespace
) -> ParquetSnapshots | SnapshotFolder:
    return (ParquetSnapshots if args.plain else SnapshotFolder)(spark, args.snapshots)


def _run_decode(spark: SparkSession, args: Namespace) -> None:
    """Decode saved pages into a download log and print the number of undecodable pages."""
    version = downloads.decode_downloads(args.saved, TableStore(spark, args.decoded))
    print("undecodable pages:", version.read("undecodable").count())


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract tables from the stored pages into a Parquet snapshot and print its name."""
    site = _site(spark, args)
    snapshots = _get_snapshot_store(spark, args)
    name = resolve_snapshot_name(args.name, args.run_date)
    if args.plain:
        extract.extract_plain(site, snapshots, name, args.csv, args.cap, args.strict)
    else:
        extract.extract_snapshot(site, snapshots, name, args.cap, strict=args.strict)
        if args.csv:
            write_csv_tables(spark, args.csv, snapshots.read(name).by_name())
    print(name)


def _run_extract_csv(spark: SparkSession, args: Namespace) -> None:
    """Extract tables from the stored pages into <table>.csv directories."""
    extract.extract_plain(
        _site(spark, args), csv_folder=args.csv, cap=args.cap, strict=args.strict
    )


def _run_finish_delivery(spark: SparkSession, args: Namespace) -> None:
    """Finish the interrupted commit of a plain or CSV extract."""
    print(*finalize_commit(spark, args.delivery), sep="\n")


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Replace the live tables with a snapshot."""
    job = load.load_with_quarantine if args.quarantine else load.load_snapshot
    job(_get_snapshot_store(spark, args), args.snapshot, _get_live_store(spark, args))


def _run_load_csv(spark: SparkSession, args: Namespace) -> None:
    """Replace the live tables with data from a directory of CSV files."""
    if args.tables.startswith("jdbc:"):
        load.load_csv_into_database(args.csv, Database(spark, args.tables))
    else:
        load.load_csv(args.csv, _get_live_store(spark, args, args.tables))


def _run_load_database(spark: SparkSession, args: Namespace) -> None:
    """Replace the database tables with the valid rows of a snapshot."""
    source = _get_snapshot_store(spark, args)
    database = Database(spark, args.url)
    reject_store = TableStore(spark, args.rejects or f"{args.snapshots}/_rejects")
    quarantine = load.load_database(source, args.snapshot, database, reject_store)
    print("rejected rows:", *quarantine.paths)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Extract and load a snapshot, and publish the athlete report with the live tables."""
    stores = (SnapshotFolder(spark, args.snapshots), _get_live_store(spark, args))
    options = (args.run_date or date.today(), args.name, args.cap, args.strict)
    refresh.refresh(_site(spark, args), *stores, *options)


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Load the latest completed snapshot into the live tables, once or at a fixed interval."""
    stores = (_get_snapshot_store(spark, args), _get_live_store(spark, args))
    start_extract_loader(
        *stores, args.interval, lenient=not args.strict
    ).awaitTermination()


def _run_complete(spark: SparkSession, args: Namespace) -> None:
    """Backfill the missing performances of one-sided live matches from the stored pages."""
    maintain.complete_matches(_get_live_store(spark, args), _site(spark, args).rows())


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Delete athletes and matches from snapshots and live tables, and print unreferenced paths."""
    snapshots = SnapshotFolder(spark, args.snapshots)
    live = _get_live_store(spark, args)
    requests = read_table(spark, args.requests, "delete_requests")
    maintain.erase_from_snapshots(snapshots, requests, live.current().read("athlete"))
    maintain.apply_deletions(live, requests)
    print(*snapshots.unreferenced_paths(), *live.unreferenced_paths(), sep="\n")


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a query on <namespace>.athlete, .match and .performance."""
    _get_live_store(spark, args)
    spark.sql(args.query).write.parquet(args.output)


def _run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate the live tables to another schema version."""
    migrate.migrate(_get_live_store(spark, args), args.to, args.strict)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Write a report on the live tables."""
    if args.tables.startswith("jdbc:"):
        tables = Database(spark, args.tables).tables()
    else:
        tables = TableStore(spark, args.tables).current().tables()
    _REPORTS[args.report](tables, args).write.parquet(args.output)


_ARGUMENTS = {
    "pages": {"help": "folder with roster_pages.parquet and athlete_pages.parquet"},
    "snapshots": {"help": "folder that holds the snapshots"},
    "snapshot": {"help": "name of the snapshot to load"},
    "csv": {"help": "folder of CSV files"},
    "live": {"help": "folder of the live tables"},
    "url": {"help": "JDBC URL of the database"},
    "report": {"choices": list(_REPORTS)},
    "tables": {"help": "folder of the live tables, or a JDBC URL"},
    "output": {"help": "new folder for the report, as Parquet"},
    "delivery": {"help": "folder of CSV files, or of one plain snapshot"},
    "saved": {"help": "folder of pages saved as <percent-encoded url>.html"},
    "decoded": {"help": "folder for the decoded download log"},
    "requests": {"help": "folder with delete_requests.parquet"},
    "namespace": {
        "help": "namespace of the SQL catalog in which the live tables are named"
    },
    "query": {"help": "the SQL text"},
    "--decoded": {
        "help": "take the download log from this folder, which `decode` has filled"
    },
    "--interval": {"help": "keep running, and look this often, such as '10 minutes'"},
    "--namespace": {
        "help": "also name the live tables in this namespace of the SQL catalog"
    },
    "--base-url": {
        "default": SiteConfig.base_url,
        "help": "address that links are relative to",
    },
    "--cap": {"type": int, "help": "read the pages of only this many athletes"},
    "--csv": {"help": "also write the tables as CSV into this folder"},
    "--method": {
        "default": submissions.DEFAULT_METHOD,
        "help": "method of the specialists",
    },
    "--name": {"help": "name of the snapshot (default: the run date)"},
    "--plain": {
        "action": "store_true",
        "help": "use <snapshot>/<table>.parquet, unversioned",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set faulty rows aside and load the rest",
    },
    "--rejects": {
        "help": "folder for the rejected rows (default: <snapshots>/_rejects)"
    },
    "--run-date": {"type": date.fromisoformat, "help": "YYYY-MM-DD (default: today)"},
    "--strict": {
        "action": "store_true",
        "help": "fail on faulty rows or an empty report",
    },
    "--to": {
        "type": int,
        "default": migrate.LATEST_SCHEMA_VERSION,
        "choices": range(migrate.LATEST_SCHEMA_VERSION + 1),
    },
}

_CRAWL_OPTIONS = "--decoded --base-url --cap --strict"
_JOBS = {
    "decode": (_run_decode, "saved decoded"),
    "extract": (
        _run_extract,
        f"pages snapshots --name --run-date --plain --csv {_CRAWL_OPTIONS}",
    ),
    "extract-csv": (_run_extract_csv, f"pages csv {_CRAWL_OPTIONS}"),
    "finish-delivery": (_run_finish_delivery, "delivery"),
    "load": (_run_load, "snapshots snapshot live --plain --quarantine --namespace"),
    "load-csv": (_run_load_csv, "csv tables --namespace"),
    "load-database": (_run_load_database, "snapshots snapshot url --plain --rejects"),
    "follow": (_run_follow, "snapshots live --plain --strict --interval --namespace"),
    "refresh": (
        _run_refresh,
        f"pages snapshots live --name --run-date --namespace {_CRAWL_OPTIONS}",
    ),
    "complete": (_run_complete, "pages live --decoded --base-url --namespace"),
    "erase": (_run_erase, "requests snapshots live --namespace"),
    "migrate": (_run_migrate, "live --to --strict --namespace"),
    "sql": (_run_sql, "live namespace query output"),
    "report": (_run_report, "report tables output --method --strict"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On a ``BoutbookError``, print it to stderr and return exit status 1."""
    parser = ArgumentParser(prog="boutbook")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.run(build_session(f"boutbook {args.job}"), args)
    except BoutbookError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
