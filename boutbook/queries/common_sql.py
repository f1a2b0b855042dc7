"""DuckDB SQL fragments shared by the reference queries."""

# A finish is any method except these scores, overtime results, decisions and placeholders.
FINISH_CONDITION = """(method NOT LIKE 'Pts:%' AND method NOT LIKE 'EBI%' AND method NOT IN
    ('N/A', 'Points', 'DQ', 'Referee Decision', 'Adv', 'Pen', '---', 'Advantages'))"""

MATCH_VALUE_COLUMNS = "year, competition, method, stage, weight"


def percent(numerator: str, denominator: str) -> str:
    return f"(((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 100)"


def cast_integer_sql(expr: str, dtype: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({expr}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS {dtype})"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


WIN_COUNT = count_where("result = 'W'")
SUBMISSION_COUNT = count_where(
    f"result = 'W' AND (method IS NULL OR {FINISH_CONDITION})"
)


def match_history_sql(prefix: str = "db_") -> str:
    """Build a subquery joining each performance to its athlete and match."""
    return f"""(
        SELECT p.id AS performance_id, a.id, name, url, match_id, {MATCH_VALUE_COLUMNS}, result
        FROM {prefix}performance p
        JOIN {prefix}athlete a ON a.id = p.athlete_id
        JOIN {prefix}match m ON m.id = p.match_id)"""


def records(prefix: str = "db_") -> str:
    return f"""(
        SELECT *, {percent("wins", "total_matches")} AS win_percent,
               {percent("subs", "wins")} AS sub_percent
        FROM (SELECT url, name, id, {WIN_COUNT} AS wins, {SUBMISSION_COUNT} AS subs, count(*) AS total_matches
              FROM {match_history_sql(prefix)} WHERE url <> '' GROUP BY url, name, id))"""


def union_tables_sql(athlete: str, match: str, performance: str) -> str:
    """Union the three tables by name. The performance id must already be ``performance_id``."""
    return f"""
        SELECT 'athlete' AS table_name, id AS athlete_id, * EXCLUDE (id) FROM {athlete}
        UNION ALL BY NAME
        SELECT 'match' AS table_name, id AS match_id, * EXCLUDE (id) FROM {match}
        UNION ALL BY NAME
        SELECT 'performance' AS table_name, * FROM {performance}"""


LIVE_PERFORMANCES = "(SELECT id AS performance_id, * EXCLUDE (id) FROM db_performance)"

TYPED_MATCHES = rf"""(
    SELECT *, CASE WHEN id IS NULL AND id_text IS NOT NULL THEN 'bad_id'
                   WHEN year IS NULL AND regexp_matches(year_text, '[^\s\v]') THEN 'bad_year'
              END AS error
    FROM (SELECT snapshot, s.id AS id_text, s.year AS year_text, {cast_integer_sql("s.id")} AS id,
                 {cast_integer_sql("s.year", "INTEGER")} AS year, competition, method, stage, weight
          FROM snap_match s))"""

VALID_MATCHES = f"""(
    SELECT * FROM (SELECT DISTINCT snapshot, id, {MATCH_VALUE_COLUMNS} FROM {TYPED_MATCHES}
                   WHERE error IS NULL AND id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY snapshot, id) = 1)"""


def valid_rows_ctes(snapshot: str) -> str:
    """Build CTEs of valid snapshot rows: ``ok_athlete``, ``ok_match`` and ``ok_performance``."""
    return f"""
        ok_athlete AS (
            SELECT * FROM (SELECT DISTINCT id, name, nickname, url FROM snap_athlete
                           WHERE snapshot = '{snapshot}' AND id IS NOT NULL AND name IS NOT NULL)
            QUALIFY count(*) OVER (PARTITION BY id) = 1),
        ok_match AS (SELECT id, {MATCH_VALUE_COLUMNS} FROM {VALID_MATCHES} WHERE snapshot = '{snapshot}'),
        ok_performance AS (
            SELECT DISTINCT NULL AS id, athlete_id,
                   {cast_integer_sql("s.match_id")} AS match_id, result
            FROM snap_performance s
            WHERE snapshot = '{snapshot}'
              AND (athlete_id IS NULL OR athlete_id IN (SELECT id FROM ok_athlete))
              AND (s.match_id IS NULL OR {cast_integer_sql("s.match_id")} IN (SELECT id FROM ok_match)))"""


# The HTML parsing below supports only what well-formed pages need: closed elements, numeric
# character references and these named entities.
_ENTITIES = {
    "amp": 38,
    "lt": 60,
    "gt": 62,
    "quot": 34,
    "apos": 39,
    "nbsp": 160,
    "eacute": 233,
}

VISIBLE_HTML = r"regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g')"


def elements(markup: str, tag: str) -> str:
    return rf"regexp_extract_all({markup}, '(?is)<{tag}\b[^>]*>(.*?)</{tag}>', 1)"


def decoded(text: str) -> str:
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({text}, '&#?\w+;|[^&]+|&'),
        lambda piece: CASE WHEN piece NOT LIKE '&%;' THEN piece
                           WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INTEGER)
                           ELSE coalesce(chr((MAP {_ENTITIES})[piece[2:-2]]), piece)
                      END), ''), {text})"""


def text_of(markup: str) -> str:
    return decoded(f"regexp_replace({markup}, '<[^>]*>', '', 'g')")


def first_link_sql(cell: str) -> str:
    return rf"regexp_extract_all({cell}, '(?i)<a\b[^>]*>')[1]"


def href_sql(cell: str) -> str:
    pattern = r"""(?i)\shref=["'']([^"'']*)"""
    return decoded(f"regexp_extract_all({first_link_sql(cell)}, '{pattern}', 1)[1]")


LATEST_PAGES = """(
    SELECT * FROM athlete_pages WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

ROSTER = f"""(
    WITH page AS (SELECT page_no, {elements(VISIBLE_HTML, "tr")} AS trs FROM roster_pages),
    tr AS (SELECT page_no, generate_subscripts(trs, 1) AS place, unnest(trs) AS markup FROM page),
    line AS (SELECT row_number() OVER (ORDER BY page_no, place) - 1 AS id,
                    {elements("markup", "td")} AS tds FROM tr),
    judged AS (SELECT id, CASE WHEN len(tds) < 3 THEN 'short_row'
                               WHEN {first_link_sql("tds[1]")} IS NULL THEN 'no_link'
                               WHEN {href_sql("tds[1]")} IS NULL THEN 'no_href' END AS error,
                      CASE WHEN error IS NULL THEN tds END AS td
               FROM line WHERE len(tds) > 0)
    SELECT id, replace({text_of("td[1]")} || ' ' || {text_of("td[2]")}, '  ', ' ') AS name,
           {text_of("td[3]")} AS nickname, 'https://example.org' || {href_sql("td[1]")} AS url,
           nullif({text_of("td[4]")}, '') AS team, error
    FROM judged)"""

RECORD_TABLE = rf"""regexp_extract_all({VISIBLE_HTML},
    '(?is)<table\b[^>]*\sclass=["'']table table-striped sort_table["''][^>]*>(.*?)</table>',
    1)[1]"""


def page_rows_sql(pages: str = LATEST_PAGES) -> str:
    """Build a subquery for each page's record table rows, with its URL, fetch id and fetch time."""
    text_columns = enumerate(
        ("result", "method", "competition", "weight", "stage", "year"), 3
    )
    text_exprs = ", ".join(
        f"{text_of(f'td[{index}]')} AS {name}" for index, name in text_columns
    )
    first_tbody = elements("found", "tbody") + "[1]"
    return f"""(
        WITH record AS (SELECT url, fetch_id, fetched_at, {RECORD_TABLE} AS found FROM {pages}),
        body AS (SELECT * EXCLUDE (found), coalesce({elements(first_tbody, "tr")}, [NULL]) AS trs
                 FROM record WHERE found IS NOT NULL),
        tr AS (SELECT * EXCLUDE (trs), (generate_subscripts(trs, 1) - 1)::INTEGER AS row_idx,
                      {elements("unnest(trs)", "td")} AS tds FROM body),
        judged AS (
            SELECT *, CASE WHEN tds IS NULL THEN 'no_tbody' WHEN len(tds) < 8 THEN 'short_row'
                           WHEN len({elements("tds[2]", "span")}) = 0 THEN 'no_span'
                           WHEN {first_link_sql("tds[2]")} IS NOT NULL
                                AND {href_sql("tds[2]")} IS NULL THEN 'no_href' END AS error,
                   CASE WHEN error IS NULL THEN tds END AS td
            FROM tr),
        named AS (SELECT *, {text_of(elements("td[2]", "span") + "[1]")} AS shown FROM judged)
        SELECT url, fetch_id, fetched_at, row_idx, {text_of("td[1]")} AS match_id,
               if(lower(shown) IN ('n/a', 'na'), 'Unknown', shown) AS opponent_name,
               'https://example.org' || {href_sql("td[2]")} AS opponent_url, {text_exprs}, error
        FROM named)"""
