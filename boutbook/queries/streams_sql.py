"""Batch DuckDB SQL equivalents of the queries in ``streams``."""

from boutbook.queries.common_sql import (
    LATEST_PAGES,
    ROSTER,
    WIN_COUNT,
    count_where,
    cast_integer_sql,
    page_rows_sql,
)
from boutbook.queries.reports_sql import ATHLETE_RECORDS

_FETCHES = "(SELECT DISTINCT * FROM athlete_pages)"
_ALL_ROWS = f"sound AS MATERIALIZED (SELECT * FROM {page_rows_sql(_FETCHES)} WHERE error IS NULL)"

STREAM_ATHLETE_RECORDS = ATHLETE_RECORDS

STREAM_PAGE_RECORDS = f"""
SELECT url, fetch_id, count(match_id) AS total_matches, {WIN_COUNT} AS wins,
       {count_where("result = 'L'")} AS losses, count(error) AS bad_rows
FROM {LATEST_PAGES} LEFT JOIN {page_rows_sql()} USING (url, fetch_id) GROUP BY url, fetch_id"""

STREAM_MATCH_UPSERT = rf"""
WITH {_ALL_ROWS},
typed AS (
    SELECT * REPLACE ({cast_integer_sql("year", "INTEGER")} AS year), {cast_integer_sql("match_id")} AS id,
           regexp_matches(sound.year, '[^\s\v]') AS has_year
    FROM sound)
SELECT id, year, competition, method, stage, weight,
       min(fetched_at) OVER (PARTITION BY id) AT TIME ZONE 'UTC' AS first_seen,
       max(fetched_at) OVER (PARTITION BY id) AT TIME ZONE 'UTC' AS last_seen
FROM typed WHERE id IS NOT NULL AND (year IS NOT NULL OR NOT has_year)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, row_idx DESC) = 1"""

STREAM_CRAWL_FRONTIER = f"""
WITH {_ALL_ROWS},
seed AS (SELECT DISTINCT url, true AS listed FROM {ROSTER} WHERE error IS NULL),
linked AS (
    SELECT opponent_url AS url, min(fetched_at) AT TIME ZONE 'UTC' AS first_linked_at
    FROM sound WHERE opponent_url IS NOT NULL GROUP BY opponent_url),
tried AS (
    SELECT url, count(DISTINCT fetch_id) AS attempts, count(html) AS pages
    FROM athlete_pages GROUP BY url)
SELECT url, coalesce(listed, false) AS on_roster, first_linked_at,
       coalesce(attempts, 0) AS failed_fetches
FROM seed FULL JOIN linked USING (url) LEFT JOIN tried USING (url) WHERE coalesce(pages, 0) = 0"""

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS fetches,
       {count_where("html IS NULL")} AS unreadable, {count_where("status >= 400")} AS http_errors,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes
FROM {_FETCHES} GROUP BY 1"""

STREAM_MATCH_CONFIRMATION = f"""
WITH {_ALL_ROWS},
sighting AS (
    FROM sound QUALIFY row_idx = min(row_idx) OVER (PARTITION BY fetch_id, match_id, opponent_url))
SELECT a.match_id, a.fetch_id AS a_fetch_id, b.fetch_id AS b_fetch_id,
       a.url AS a_url, b.url AS b_url,
       greatest(a.fetched_at, b.fetched_at) AT TIME ZONE 'UTC' AS confirmed_at,
       [a.result, b.result] IN (['W', 'L'], ['L', 'W'], ['D', 'D']) AS consistent
FROM sighting a
JOIN sighting b ON a.match_id = b.match_id AND a.opponent_url = b.url AND b.opponent_url = a.url
WHERE a.url < b.url AND abs(epoch_us(a.fetched_at) - epoch_us(b.fetched_at)) <= 86400000000"""
