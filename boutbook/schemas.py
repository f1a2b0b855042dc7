"""Explicit schemas, so that no job has to scan its input for schema inference."""

LIVE_SCHEMAS = {
    "athlete": "id bigint, name string, nickname string, url string",
    "match": "id bigint, year int, competition string, method string, stage string, weight string",
    "performance": "id bigint, athlete_id bigint, match_id bigint, result string",
}

# Snapshots store match ids and years as raw strings from the site; they are cast on load.
SNAPSHOT_SCHEMAS = {
    "athlete": LIVE_SCHEMAS["athlete"],
    "match": (
        "id string, year string, competition string, method string, stage string, weight string"
    ),
    "performance": "match_id string, athlete_id bigint, result string",
}

MATCH_FIELDS = ("year", "competition", "method", "stage", "weight")

INPUT_SCHEMAS = {
    "roster_pages": "page_no bigint, url string, html string",
    "athlete_pages": "fetch_id bigint, url string, fetched_at timestamp, status int, html string",
    "snap_athlete": f"snapshot string, {SNAPSHOT_SCHEMAS['athlete']}",
    "snap_match": f"snapshot string, {SNAPSHOT_SCHEMAS['match']}",
    "snap_performance": f"snapshot string, {SNAPSHOT_SCHEMAS['performance']}",
    "snap_events": "event_id bigint, snapshot string, finished_at timestamp",
    "csv_files": "path string, folder string, table_name string, content string",
    "db_athlete": LIVE_SCHEMAS["athlete"],
    "db_match": LIVE_SCHEMAS["match"],
    "db_performance": LIVE_SCHEMAS["performance"],
    "legacy_url": "id bigint, url string, athlete_id bigint",
    "delete_requests": (
        "request_id bigint, requested_at timestamp, athlete_id bigint, match_id bigint"
    ),
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))
