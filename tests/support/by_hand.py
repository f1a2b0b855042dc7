"""Naive reference implementations for results that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict, deque
from dataclasses import dataclass, field

from boutbook.queries import pages_sql
from boutbook.schemas import SNAPSHOT_SCHEMAS, parse_column_types
from tests.support.frames import fetch_sql_rows


@dataclass
class CrawlResult:
    athletes: list[tuple] = field(default_factory=list)
    matches: set[tuple] = field(default_factory=set)
    performances: set[tuple] = field(default_factory=set)
    sightings: Counter = field(default_factory=Counter)
    malformed: set[tuple] = field(default_factory=set)


def run_reference_crawl(data_dir: str, cap: int | None = None) -> CrawlResult:
    """Crawl athlete pages sequentially in ID order."""
    rows_by_url = defaultdict(list)
    for url, *row in fetch_sql_rows(
        data_dir, f"{pages_sql.EXTRACT_MATCH_ROWS} ORDER BY row_idx"
    ):
        rows_by_url[url].append(row)
    crawl = CrawlResult()
    for *athlete, error in sorted(fetch_sql_rows(data_dir, pages_sql.EXTRACT_ROSTER)):
        if error:
            crawl.malformed.add((None, athlete[0], error))
        else:
            crawl.athletes.append((*athlete, 0))
    athlete_ids = {(athlete[3], None): athlete[0] for athlete in crawl.athletes}
    for index, (athlete_id, _, _, url, depth) in enumerate(crawl.athletes):
        if index == cap:
            break
        for row_idx, match_id, name, link, result, *details, error in rows_by_url.get(
            url, []
        ):
            if error:
                crawl.malformed.add((url, row_idx, error))
                continue
            opponent_key = (link, None if link else name)
            if opponent_key not in athlete_ids:
                athlete_ids[opponent_key] = crawl.athletes[-1][0] + 1
                crawl.athletes.append(
                    (athlete_ids[opponent_key], name, "", link or "", depth + 1)
                )
            method, competition, weight, stage, year = details
            crawl.sightings[athlete_ids[opponent_key]] += 1
            crawl.matches.add((match_id, year, competition, method, stage, weight))
            crawl.performances.add((match_id, athlete_id, result))
            if not link:
                crawl.performances.add(
                    (
                        match_id,
                        athlete_ids[opponent_key],
                        {"W": "L", "L": "W"}.get(result, "D"),
                    )
                )
    return crawl


def parse_csv_records(content: str) -> list[list[str | None] | None]:
    """Parse CSV one character at a time; on malformed quoting, append None and stop."""
    remaining = deque(content)
    records = []
    fields = []

    def consume(prefix: str) -> bool:
        matched = len(remaining) >= len(prefix) and all(
            remaining[i] == c for i, c in enumerate(prefix)
        )
        for _ in prefix if matched else "":
            remaining.popleft()
        return matched

    while remaining or fields:
        quoted, value = consume('"'), ""
        while quoted:
            if not remaining:
                return [*records, None]
            if consume('""'):
                value += '"'
            elif consume('"'):
                break
            else:
                value += remaining.popleft()
        while not (
            end_of_record := not remaining or consume("\n") or consume("\r\n")
        ) and not consume(","):
            if quoted or remaining[0] == '"':
                return [*records, None]
            value += remaining.popleft()
        fields.append(value if quoted or value else None)
        if end_of_record:
            records += [] if fields == [None] else [fields]
            fields = []
    return records


def _fails_cast(column: str, text: str | None) -> bool:
    if text is None or column == "year" and not text.strip(" \t\n\v\f\r"):
        return False
    limit = 2**31 if column == "year" else 2**63
    return not (
        re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII) and -limit <= int(text) < limit
    )


def find_expected_csv_errors(table: str, content: str) -> list[tuple[int, str]]:
    header, *records = parse_csv_records(content) or [None]
    allowed_cols = (
        parse_column_types(SNAPSHOT_SCHEMAS[table]) if table in SNAPSHOT_SCHEMAS else {}
    )
    if header is None or len(set(header) & set(allowed_cols)) < len(header):
        return [(0, "bad_header")]
    required_cols = {"athlete": ["id", "name"], "match": ["id"], "performance": []}[
        table
    ]
    errors = []
    for record_number, record in enumerate(records, 1):
        values = dict(zip(header, record or []))
        if record is None:
            errors.append((record_number, "bad_quoting"))
        elif len(record) > len(header):
            errors.append((record_number, "extra_fields"))
        elif any(
            _fails_cast(c, values.get(c))
            for c in ("id", "match_id", "athlete_id", "year")
        ):
            errors.append((record_number, "bad_number"))
        elif any(values.get(column) is None for column in required_cols):
            errors.append((record_number, "missing_value"))
    return errors


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]
