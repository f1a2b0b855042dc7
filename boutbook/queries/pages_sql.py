"""DuckDB reference SQL for the queries in ``pages``."""

from boutbook.queries.common_sql import (
    LATEST_PAGES,
    RECORD_TABLE,
    ROSTER,
    MATCH_VALUE_COLUMNS,
    VISIBLE_HTML,
    elements,
    first_link_sql,
    href_sql,
    page_rows_sql,
    text_of,
)

SOUND_ROWS = (
    f"sound AS MATERIALIZED (SELECT * FROM {page_rows_sql()} WHERE error IS NULL)"
)
_STORED = "(SELECT DISTINCT url FROM athlete_pages WHERE html IS NOT NULL)"

CURRENT_PAGES = f"""
SELECT url, fetch_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, status,
       sha256(html) AS html_sha256, fetches
FROM (SELECT url, count(DISTINCT fetch_id) AS fetches FROM athlete_pages GROUP BY url)
LEFT JOIN {LATEST_PAGES} USING (url)"""

EXTRACT_ROSTER = f"SELECT * EXCLUDE (team) FROM {ROSTER}"

EXTRACT_MATCH_ROWS = f"SELECT * EXCLUDE (fetch_id, fetched_at) FROM {page_rows_sql()}"

EXTRACT_TABLE_CELLS = f"""
WITH page AS (SELECT url, {elements(VISIBLE_HTML, "table")} AS parts FROM {LATEST_PAGES}),
grid AS (SELECT url, (generate_subscripts(parts, 1) - 1)::INTEGER AS table_idx,
                {elements("unnest(parts)", "tr")} AS trs FROM page),
line AS (SELECT url, table_idx, (generate_subscripts(trs, 1) - 1)::INTEGER AS row_idx,
                {elements("unnest(trs)", "td")} AS tds FROM grid),
cell AS (SELECT url, table_idx, row_idx, (generate_subscripts(tds, 1) - 1)::INTEGER AS cell_idx,
                unnest(tds) AS td FROM line)
SELECT * EXCLUDE (td), {text_of("td")} AS cell_text,
       {text_of(elements("td", "span") + "[1]")} AS span_text,
       {first_link_sql("td")} IS NOT NULL AS has_link, {href_sql("td")} AS href
FROM cell"""

PAGE_PARSE_REPORT = f"""
WITH page AS (SELECT url, {RECORD_TABLE} IS NOT NULL AS has_table FROM {LATEST_PAGES}),
tally AS (
    SELECT url, count(*) - count(error) AS good, count(error) AS bad,
           arg_min(error, row_idx) AS first_error
    FROM {page_rows_sql()} GROUP BY url)
SELECT url, CASE WHEN has_table IS NULL THEN 'no_page' WHEN NOT has_table THEN 'no_table'
                 WHEN first_error = 'no_tbody' THEN 'no_tbody' WHEN good IS NULL THEN 'empty'
                 WHEN bad > 0 THEN 'row_errors' ELSE 'ok' END AS outcome,
       coalesce(good, 0) AS good_rows, coalesce(bad, 0) AS bad_rows, first_error
FROM (SELECT DISTINCT url FROM athlete_pages)
LEFT JOIN page USING (url) LEFT JOIN tally USING (url)"""

DISTINCT_MATCHES = f"""
WITH {SOUND_ROWS}
SELECT match_id, {MATCH_VALUE_COLUMNS}, count(*) AS sightings, count(DISTINCT url) AS page_count,
       min(url) AS first_url, count(*) OVER (PARTITION BY match_id) AS versions
FROM sound GROUP BY match_id, {MATCH_VALUE_COLUMNS}"""

ONE_SIDED_LISTINGS = f"""
WITH {SOUND_ROWS},
listing AS (
    SELECT DISTINCT url, match_id, opponent_url, result FROM sound WHERE opponent_url <> url)
SELECT l.*, CASE WHEN l.opponent_url NOT IN {_STORED} THEN 'no_page'
                 WHEN count(c.url) = 0 THEN 'not_listed' ELSE 'result_differs' END AS problem
FROM listing l LEFT JOIN sound c ON c.url = l.opponent_url AND c.match_id = l.match_id
GROUP BY l.url, l.match_id, l.opponent_url, l.result
HAVING count(*) FILTER (
    WHERE c.result = CASE l.result WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' ELSE 'D' END) = 0"""

FREQUENT_OPPONENT_NAMES = f"""
WITH {SOUND_ROWS}
SELECT opponent_name, count(*) AS sightings, (SELECT count(*) FROM sound) AS total_rows
FROM sound GROUP BY opponent_name HAVING count(*) * 5000 >= (SELECT count(*) FROM sound)"""

_REACHED = f"""
WITH RECURSIVE {SOUND_ROWS},
seed AS MATERIALIZED (SELECT DISTINCT url FROM {ROSTER} WHERE error IS NULL),
reached(url, crawl_round) USING KEY (url) AS (
    SELECT url, 0 FROM seed
    UNION ALL
    SELECT DISTINCT opponent_url, crawl_round + 1 FROM reached JOIN sound USING (url)
    WHERE opponent_url NOT IN (SELECT url FROM recurring.reached))"""

CRAWL_CLOSURE = (
    f"{_REACHED} SELECT url, crawl_round, url IN {_STORED} AS found FROM reached"
)

CRAWL_GAPS = f"""
{_REACHED},
gap AS (
    SELECT url, 'missing_page' AS gap FROM reached WHERE url NOT IN {_STORED}
    UNION ALL
    SELECT url, 'unreached' FROM {_STORED} WHERE url NOT IN (SELECT url FROM reached))
SELECT g.*, url IN (FROM seed) AS on_roster,
       (SELECT count(DISTINCT s.url) FROM sound s WHERE opponent_url = g.url AND s.url <> g.url)
           AS linked_from,
       (SELECT count(*) FROM sound s WHERE s.url = g.url) AS own_rows
FROM gap g"""

_EARLIER = LATEST_PAGES.replace(
    "WHERE", "WHERE fetched_at < TIMESTAMPTZ '2025-07-06 00:00:00+00' AND"
)
_COMPARED = f"url, match_id, opponent_name, opponent_url, result, {MATCH_VALUE_COLUMNS}"

REFRESH_CHANGED_PAGES = f"""
WITH later AS MATERIALIZED {page_rows_sql()},
now AS (SELECT {_COMPARED} FROM later WHERE error IS NULL),
was AS MATERIALIZED (SELECT {_COMPARED} FROM {page_rows_sql(_EARLIER)} WHERE error IS NULL),
added AS (FROM now EXCEPT FROM was), removed AS (FROM was EXCEPT FROM now)
SELECT c.url,
       CASE WHEN e.html IS NULL THEN 'new' WHEN e.html = c.html THEN 'same' ELSE 'changed' END
           AS change_type,
       (SELECT count(*) FROM now WHERE now.url = c.url) AS good_rows,
       (SELECT count(error) FROM later WHERE later.url = c.url) AS bad_rows,
       (SELECT count(*) FROM added WHERE added.url = c.url) AS rows_added,
       (SELECT count(*) FROM removed WHERE removed.url = c.url) AS rows_removed
FROM {LATEST_PAGES} c LEFT JOIN {_EARLIER} e ON e.url = c.url"""
