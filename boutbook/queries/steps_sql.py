"""DuckDB SQL equivalents of the queries in ``steps``."""

from boutbook.queries.common_sql import (
    LATEST_PAGES,
    FINISH_CONDITION,
    ROSTER,
    MATCH_VALUE_COLUMNS,
    VISIBLE_HTML,
    elements,
    union_tables_sql,
)
from boutbook.queries.pages_sql import SOUND_ROWS

_READERS = f"(SELECT id AS reader_id, url FROM {ROSTER} WHERE error IS NULL)"

SCAN_PAGES = f"SELECT url, html FROM {LATEST_PAGES}"

SCAN_PARQUET_SNAPSHOT = f"""
SELECT * EXCLUDE (snapshot) FROM ({union_tables_sql("snap_athlete", "snap_match", "snap_performance")})
WHERE snapshot = '2025-04-01'"""

ROW_ORDINAL = f"""
WITH page AS (SELECT page_no, {elements(VISIBLE_HTML, "tr")} AS trs FROM roster_pages),
tr AS (SELECT page_no, generate_subscripts(trs, 1) AS place, unnest(trs) AS markup FROM page)
SELECT row_number() OVER (ORDER BY page_no, place) - 1 AS id, page_no,
       (place - 1)::INTEGER AS row_idx, len({elements("markup", "td")})::INTEGER AS cell_count
FROM tr"""

CRAWL_BUDGET = f"""
SELECT * FROM {_READERS} QUALIFY row_number() OVER (ORDER BY reader_id) <= count(*) OVER () // 2"""

JOIN_FRONTIER_PAGES = (
    f"SELECT *, url IN (SELECT url FROM {LATEST_PAGES}) AS found FROM {_READERS}"
)

# Athlete ids are omitted because SQL cannot reproduce the crawl's id assignment.
MATCHES_AND_OWNERS_RESULTS = f"""
WITH {SOUND_ROWS}
SELECT DISTINCT 'match' AS table_name, match_id, {MATCH_VALUE_COLUMNS} FROM sound
UNION ALL BY NAME
SELECT DISTINCT 'performance' AS table_name, match_id, url, result FROM sound"""

MIRROR_PERFORMANCES = f"""
WITH {SOUND_ROWS}
SELECT DISTINCT match_id, opponent_name AS name,
       CASE result WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' ELSE 'D' END AS result
FROM sound WHERE opponent_url IS NULL"""

ROUTE_LINKED = f"""
WITH {SOUND_ROWS}
SELECT url, row_idx, if(opponent_url IS NULL, 'name', 'url') AS key_kind,
       coalesce(opponent_url, opponent_name) AS key_value
FROM sound"""

PICK_BY_ORDER = """
SELECT if(url <> '', 'url', 'name') AS key_kind, if(url <> '', url, name) AS key_value,
       max(id) AS id
FROM db_athlete GROUP BY 1, 2"""

LOOKUP_BY_URL = f"""
WITH {SOUND_ROWS}
SELECT url, row_idx, opponent_url,
       (SELECT max(id) FROM db_athlete a WHERE a.url = opponent_url) AS opponent_id
FROM sound WHERE opponent_url IS NOT NULL"""

LOOKUP_BY_NAME = f"""
WITH {SOUND_ROWS}
SELECT url, row_idx, opponent_name,
       (SELECT max(id) FROM db_athlete a WHERE name = opponent_name AND coalesce(a.url, '') = '')
           AS opponent_id
FROM sound WHERE opponent_url IS NULL"""

ANTI_JOIN_NEW_ATHLETES = f"""
SELECT key_kind, key_value FROM ({ROUTE_LINKED})
EXCEPT SELECT key_kind, key_value FROM ({PICK_BY_ORDER})"""

FILTER_PROFILED = "SELECT id, name, url FROM db_athlete WHERE url <> ''"

FILTER_FINISH_METHODS = f"SELECT * FROM db_match WHERE {FINISH_CONDITION}"
