"""Synthetic input tables that cover the edge cases the schemas allow.

They include nulls in all nullable columns, duplicate rows and keys, extreme and negative ids, a
skewed key with a third of the rows, deliberately malformed HTML and CSV, and encoding edge cases.
"""

from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from boutbook.schemas import INPUT_SCHEMAS
from tests.support.frames import make_arrow_table

BASE_URL = "https://example.org"
START_TIME = datetime(2025, 7, 1, tzinfo=UTC)

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi"',
    "a,b",
    "line\nbreak",
    "cr\r\nlf",
    "back\\slash",
    "\\N",
]
EDGE_CASE_STRINGS += [
    "N/A",
    "NULL",
    "Zoë",
    "ｚ",
    "🥋",
    "#1",
    "lone\rcr",
    '"',
    "x" * 5000,
]
NAMES = ["Ana Reis", "Ána  Reis", "ana reis", "Ana Rei", "Ana Ruis", "Bo Lund"]
NAMES += ["Unknown", "", "李 明"]
METHODS = (
    ["Armbar"] * 8
    + ["Triangle"] * 4
    + ["Points", "Pts: 4x2", "Pts: 0x0, Adv", "Pts: 1234x1"]
)
METHODS += [None, "", "pts: 2x0", " Points ", "EBI/OT", "Pts:", "Pts: 10 x 2"]
METHODS += ["DQ", "ｚ", "🥋", "---"]
YEARS = [2018, 2019, 2019, 2021, 2022, 2023] * 5 + [None, 201, 2**31 - 1, -(2**31)]
SNAPSHOT_NAMES = [
    "2025-03-01",
    "2025-04-01",
    "2025-05-01",
    "2025-05-03",
    "odd/näme*",
    "",
]


def render_opponent_cell(name: str, href: str | None = None) -> str:
    link = "" if href is None else f'<a href="{escape(href)}">{escape(name)}</a>'
    return f"<span>{escape(name)}</span>{link}"


def render_table_row(*cells: object) -> str:
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def render_record_row(
    match_id, opponent: str, result="W", method="Armbar", year="2020"
) -> str:
    return render_table_row(
        match_id, opponent, result, method, "Mat &amp; Belt", "76KG", "F", year
    )


def render_record_page(*rows: str) -> str:
    head = "<thead><tr><th>No.</th></tr></thead>"
    body = f"<tbody>{''.join(rows)}</tbody>"
    return f'<table class="table table-striped sort_table">{head}{body}</table>'


def render_roster_row(
    href: str, first_name: str = "First", last_name: str = "Last", *extra_cells: str
) -> str:
    return render_table_row(
        f'<a href="{href}">{first_name}</a>', last_name, *(extra_cells or ("", "Team"))
    )


def render_roster_page(*rows: str) -> str:
    return f"<table><tr><th>Name</th></tr>{''.join(rows)}</table>"


def _generate_live_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    athlete_ids = [*range(-2, 22), 2**62, -(2**63)]
    urls = [None, "", *(f"{BASE_URL}/?p={page}" for page in range(14))]
    athletes = [
        (i, choice(NAMES), choice([None, *EDGE_CASE_STRINGS]), choice(urls))
        for i in athlete_ids
    ]
    athletes += [(100, "Star", "", f"{BASE_URL}/?p=100"), (101, "Idle", "", "")]
    match_ids = [*range(-5, 420), 2**63 - 1]
    matches = [
        (
            i,
            choice(YEARS),
            choice(["Cup", "Cup", "Open", None, choice(EDGE_CASE_STRINGS)]),
            choice(METHODS),
            choice(["R1", "QF", "SF", "F", "3RD", "", None]),
            choice(["70KG", "70kg", "ABS", None]),
        )
        for i in match_ids
    ]
    skewed_athlete_ids = athlete_ids + [100] * 14 + [None, 999]
    outcomes = ["WL"] * 12 + [
        "DD",
        "WW",
        "W",
        "",
        "WLL",
        ["w", "L"],
        ["W", None],
        ["W ", "NC"],
    ]
    performances = [
        (choice(skewed_athlete_ids), match_id, result)
        for match_id in [*match_ids, None, None, 9999]
        for result in choice(outcomes)
    ]
    performances += rng.sample(performances, 60) + [
        (choice(skewed_athlete_ids), 7, "W") for _ in range(40)
    ]
    delete_requests = [
        (
            i,
            START_TIME,
            choice([None, None, 999, choice(athlete_ids)]),
            choice([None, 9999, choice(match_ids)]),
        )
        for i in range(20)
    ]
    return {
        "db_athlete": athletes,
        "db_match": matches,
        "db_performance": [
            (3 * i - 50, *performance) for i, performance in enumerate(performances)
        ],
        "legacy_url": [
            (i, choice(["", "/old", f"/old/{i}"]), choice(skewed_athlete_ids))
            for i in range(30)
        ],
        "delete_requests": delete_requests + delete_requests[:3],
    }


def _generate_snapshot_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    match_ids = [
        *map(str, range(30)),
        "007",
        " 8\t",
        "+9",
        "-3",
        "TBD",
        "",
        " ",
        "4.0",
        "9" * 19,
        None,
    ]
    years = ["2019"] * 12 + [" 2019 ", "2020", "", " ", None]
    years += ["2018/19", "２０２０", "9" * 11, "\x002019"]
    athletes, matches, performances = [], [], []
    for snapshot_name in SNAPSHOT_NAMES:
        for _ in range(30):
            url = choice([None, "", "Bo Lund", f"{BASE_URL}/?p={rng.randrange(20)}"])
            athlete_id = choice([None, *range(45)])
            athlete_name = choice([None, *NAMES])
            athletes.append(
                (snapshot_name, athlete_id, athlete_name, choice([None, "", "Z"]), url)
            )
        for _ in range(45):
            method = choice(["Armbar"] * 10 + [None, ""])
            matches.append(
                (
                    snapshot_name,
                    choice(match_ids),
                    choice(years),
                    "Cup",
                    method,
                    None,
                    "ABS",
                )
            )
        for _ in range(0 if snapshot_name == "2025-05-03" else 200):
            performances.append(
                (
                    snapshot_name,
                    choice(match_ids),
                    choice([None, *range(45)]),
                    choice(["W", "L", None]),
                )
            )
    event_snapshot_names = [*SNAPSHOT_NAMES[:4], None, "", "absent"]
    events = [
        (i, name, START_TIME + timedelta(days=i % 4))
        for i, name in enumerate(event_snapshot_names)
    ]
    tables = {
        "snap_athlete": athletes,
        "snap_match": matches,
        "snap_performance": performances,
    }
    return {
        name: rows + rows[::7]
        for name, rows in (tables | {"snap_events": events}).items()
    }


def _generate_record_page(rng: Random) -> str:
    choice = rng.choice
    methods = ["Armbar"] * 6 + [
        '<a href="/holds/1">Cl&eacute; &quot;x&quot;</a>',
        "two\r\nlines",
    ]

    def generate_row() -> str:
        href = choice(
            [None, f"/?p={rng.randrange(34)}", f"/?p={rng.randrange(6)}", "/?p=1&tab=2"]
        )
        valid_cell = render_opponent_cell(
            choice([*NAMES, "N/A", "na", "O'Dea <jr>"]), href
        )
        opponent = choice(
            [valid_cell] * 12 + ["no span", "<span>x</span><a>no href</a>"]
        )
        row = render_record_row(
            choice([*range(8), *range(8), "07", "TBD", "", "1,2"]),
            opponent,
            choice(["W", "<b>W</b>", "L", "L", "D", "", "w"]),
            choice(methods),
            choice(["2020"] * 8 + ["", " 2020", "?"]),
        )
        return choice(
            [row] * 10
            + [row * 2, f"<!-- {row} -->", render_table_row("short"), "<tr></tr>"]
        )

    record_page = render_record_page(*(generate_row() for _ in range(rng.randrange(9))))
    variants = [None, None, "", "<p>Busy</p>", record_page.replace("tbody", "div")]
    variants += [
        f"<script>'{record_page}'</script>",
        record_page.replace("td>", "TD>").replace('"', "'"),
    ]
    return choice(
        [record_page] * 8
        + [render_roster_page(render_table_row("other")) + record_page]
        + variants
    )


def _generate_page_tables(rng: Random) -> dict[str, list[tuple]]:
    fetches = [
        (
            fetch_id,
            f"{BASE_URL}/?p={rng.choice([0, rng.randrange(6), rng.randrange(40)])}",
            START_TIME
            + timedelta(hours=12 * rng.randrange(8), microseconds=rng.randrange(2)),
            rng.choice([200, 200, 404, 500, None]),
            _generate_record_page(rng),
        )
        for fetch_id in range(200)
    ]
    malformed_rows = [
        render_table_row("short"),
        render_table_row("no link", "b", "c"),
        render_table_row("<a>x</a>", "b", "c"),
    ]
    row_without_team = render_roster_row("/?p=2", "A", "B", "C")
    roster = [
        (
            40,
            "/r",
            render_roster_page(
                render_roster_row("/?p=1", "Twice"),
                render_roster_row("/?p=77"),
                *malformed_rows,
            ),
        ),
        (
            -3,
            "/r",
            render_roster_page(
                render_roster_row("/?p=1", "Pad  ", "Ded"), row_without_team
            ),
        ),
        (5, "/r", ""),
        (
            6,
            "/r",
            render_roster_page(
                render_roster_row(
                    "/?p=3", "Z&#246;e", "<em>L</em>", "&quot;Z&quot;", ""
                )
            ),
        ),
    ]
    return {"athlete_pages": fetches + fetches[::9], "roster_pages": roster}


def _generate_csv_files(rng: Random) -> list[tuple]:
    choice = rng.choice
    headers = {
        "athlete": [
            "id,name,nickname,url",
            'name,"id"',
            "id",
            "id,id",
            "id,age",
            "id,",
            '"id',
        ],
        "match": ["id,year,competition,method,stage,weight", "year,id", "\nid,method"],
        "performance": ["match_id,athlete_id,result", "result"],
        "referee": ["id"],
    }
    fields = [
        "1",
        "22",
        " 3",
        '"4"',
        "5",
        "6",
        "",
        '""',
        "N/A",
        '"a,""b""\r\n\nc"',
        "cr\rcr",
        " ",
    ]
    fields = fields * 6 + ['mid"quote', '"open', '"closed"late']
    files = []
    for file_index in range(60):
        table = choice(list(headers))
        line_ending = choice(["\n", "\r\n"])
        num_records = rng.randrange(9)
        records = [
            ",".join(rng.choices(fields, k=rng.randrange(5)))
            for _ in range(num_records)
        ]
        content = line_ending.join([choice(headers[table]), *records]) + choice(
            ["", line_ending]
        )
        files.append((f"edited/{file_index}.csv", "edited", table, content))
    return [*files, ("edited/empty.csv", "edited", "match", "")]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = (
        _generate_live_tables(rng)
        | _generate_snapshot_tables(rng)
        | _generate_page_tables(rng)
    )
    tables["csv_files"] = _generate_csv_files(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
