"""DuckDB reference SQL for the queries in ``loads``.

A load may assign performance ids in any order, so the SQL for loads omits those ids.
"""

from boutbook.queries.audits_sql import canonical_athletes_sql
from boutbook.queries.common_sql import (
    LIVE_PERFORMANCES,
    VALID_MATCHES,
    TYPED_MATCHES,
    MATCH_VALUE_COLUMNS,
    valid_rows_ctes,
    cast_integer_sql,
    page_rows_sql,
    union_tables_sql,
)


def cast_snapshot_sql(name: str) -> str:
    """Build the SQL for a snapshot's rows after a strict load."""
    snapshot_filter = f"WHERE snapshot = '{name}'"
    match_id = cast_integer_sql("match_id")
    return union_tables_sql(
        f"(SELECT * EXCLUDE (snapshot) FROM snap_athlete {snapshot_filter})",
        f"(SELECT id, {MATCH_VALUE_COLUMNS} FROM {TYPED_MATCHES} {snapshot_filter})",
        f"(SELECT athlete_id, {match_id} AS match_id, result FROM snap_performance {snapshot_filter})",
    )


def validated_snapshot_sql(name: str) -> str:
    """Build the SQL for a snapshot's valid rows after a load with quarantine."""
    union_sql = union_tables_sql("ok_athlete", "ok_match", "ok_performance")
    return f"WITH {valid_rows_ctes(name)} SELECT * EXCLUDE (id) FROM ({union_sql})"


EXPORT_TABLES_CSV = union_tables_sql("db_athlete", "db_match", LIVE_PERFORMANCES)

SNAPSHOT_OVERWRITE = f"""
WITH stored AS (
    SELECT snapshot, * EXCLUDE (snapshot)
    FROM ({union_tables_sql("snap_athlete", "snap_match", "snap_performance")}))
SELECT * FROM stored WHERE snapshot <> '2025-05-01'
UNION ALL
SELECT * REPLACE ('2025-05-01' AS snapshot) FROM stored WHERE stored.snapshot = '2025-05-03'"""

CASCADE_DELETE = f"""
WITH a AS (SELECT id FROM db_athlete SEMI JOIN delete_requests ON id = athlete_id),
m AS (SELECT id FROM db_match SEMI JOIN delete_requests ON id = match_id),
athlete AS (FROM db_athlete ANTI JOIN a USING (id)),
bout AS (FROM db_match ANTI JOIN m USING (id)),
side AS (FROM {LIVE_PERFORMANCES} ANTI JOIN a ON a.id = athlete_id ANTI JOIN m ON m.id = match_id)
{union_tables_sql("athlete", "bout", "side")}"""

MERGE_DUPLICATE_ATHLETES = f"""
WITH heir AS (
    SELECT id AS athlete_id, if(url <> '', max(id) OVER (PARTITION BY url), id) AS survivor
    FROM db_athlete),
athlete AS (FROM db_athlete WHERE id IN (SELECT survivor FROM heir)),
moved AS (
    SELECT id AS performance_id, coalesce(survivor, athlete_id) AS athlete_id, match_id, result
    FROM db_performance LEFT JOIN heir USING (athlete_id)),
side AS (
    FROM moved QUALIFY athlete_id IS NULL OR match_id IS NULL
        OR performance_id = min(performance_id) OVER (PARTITION BY athlete_id, match_id, result))
{union_tables_sql("athlete", "db_match", "side")}"""


def _merged_athletes_sql(source_relation: str) -> str:
    return f"""
WITH known AS (FROM {canonical_athletes_sql("db_athlete")}),
offered AS (FROM {canonical_athletes_sql(source_relation)}),
paired AS (SELECT k.id AS live_id, o.* FROM offered o LEFT JOIN known k USING (key_kind, key_value))
SELECT a.id, if(p.id IS NULL, a.name, p.name) AS name,
       if(p.id IS NULL, a.nickname, p.nickname) AS nickname, a.url, p.id AS snapshot_id,
       CASE WHEN p.id IS NULL THEN 'unmatched'
            WHEN a.name <> p.name OR a.nickname IS DISTINCT FROM p.nickname THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM db_athlete a LEFT JOIN paired p ON p.live_id = a.id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM db_athlete)
           + row_number() OVER (ORDER BY id, coalesce(url, ''), name),
       name, nickname, coalesce(url, ''), id, 'inserted'
FROM paired WHERE live_id IS NULL"""


MERGE_ATHLETES_STABLE_IDS = _merged_athletes_sql(
    "(FROM snap_athlete WHERE snapshot = '2025-04-01')"
)

_IDENTITY = "if(url <> '', 'url:' || url, 'name:' || name)"

# New performances may be assigned ids in any order, so their ids are null here.
LIVE_TABLES_AFTER_MERGE = f"""
WITH {valid_rows_ctes("2025-05-01")},
athlete AS (SELECT id, name, nickname, url FROM ({_merged_athletes_sql("ok_athlete")})),
bout AS (FROM db_match ANTI JOIN ok_match USING (id) UNION ALL FROM ok_match),
delivered AS (
    SELECT DISTINCT live.id AS athlete_id, match_id, result
    FROM ok_performance p
    JOIN (SELECT id, {_IDENTITY} AS who FROM ok_athlete) crawled ON crawled.id = p.athlete_id
    JOIN (SELECT max(id) AS id, {_IDENTITY} AS who FROM athlete GROUP BY who) live USING (who)
    WHERE match_id IS NOT NULL),
side AS (
    FROM {LIVE_PERFORMANCES} ANTI JOIN delivered USING (athlete_id, match_id)
    UNION ALL
    SELECT (SELECT min(id) FROM db_performance p
            WHERE p.athlete_id = d.athlete_id AND p.match_id = d.match_id
              AND p.result IS NOT DISTINCT FROM d.result), *
    FROM delivered d)
{union_tables_sql("athlete", "bout", "side")}"""

ERASE_FROM_SNAPSHOTS = f"""
WITH unwanted AS (
    SELECT {_IDENTITY} AS who FROM db_athlete SEMI JOIN delete_requests ON id = athlete_id),
gone AS (FROM snap_athlete SEMI JOIN unwanted ON who = {_IDENTITY}),
asked AS (SELECT match_id AS number FROM delete_requests),
athlete AS (FROM snap_athlete ANTI JOIN unwanted ON who = {_IDENTITY}),
bout AS (FROM snap_match ANTI JOIN asked ON number = {cast_integer_sql("id")}),
side AS (
    FROM snap_performance p
    ANTI JOIN gone ON gone.snapshot = p.snapshot AND gone.id = athlete_id
    ANTI JOIN asked ON number = {cast_integer_sql("match_id")})
SELECT snapshot, * EXCLUDE (snapshot) FROM ({union_tables_sql("athlete", "bout", "side")})"""

UPSERT_MATCHES = f"""
WITH offered AS (
    SELECT NULL AS snapshot, id, {MATCH_VALUE_COLUMNS} FROM db_match
    UNION ALL
    FROM {VALID_MATCHES} WHERE snapshot IN ('2025-03-01', '2025-04-01', '2025-05-01')),
altered AS (
    FROM offered QUALIFY row({MATCH_VALUE_COLUMNS}) IS DISTINCT FROM
        lag(row({MATCH_VALUE_COLUMNS})) OVER (PARTITION BY id ORDER BY snapshot NULLS FIRST))
SELECT id, {MATCH_VALUE_COLUMNS}, snapshot AS changed_in FROM altered
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot DESC NULLS LAST) = 1"""

COMPLETE_ONE_SIDED_MATCHES = f"""
WITH listing AS (
    SELECT DISTINCT url, {cast_integer_sql("r.match_id")} AS match_id, opponent_url,
           if(opponent_url IS NULL, opponent_name, NULL) AS opponent_name
    FROM {page_rows_sql()} r WHERE error IS NULL),
lone AS (
    FROM db_performance WHERE match_id IN (SELECT id FROM db_match)
    QUALIFY count(*) OVER (PARTITION BY match_id) = 1),
listed AS (
    SELECT p.id, p.match_id, p.result, a.url AS own_url, count(l.url) AS opponents,
           max(opponent_url) AS link, max(opponent_name) AS shown
    FROM lone p LEFT JOIN db_athlete a ON a.id = p.athlete_id AND a.url <> ''
    LEFT JOIN listing l ON l.url = a.url AND l.match_id = p.match_id GROUP BY ALL),
fitted AS (
    SELECT *, coalesce(
        (SELECT max(a.id) FROM db_athlete a WHERE a.url = link),
        (SELECT max(a.id) FROM db_athlete a WHERE a.name = shown AND coalesce(a.url, '') = '')
    ) AS fitting FROM listed),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN opponents = 0 THEN 'not_listed' WHEN opponents > 1 THEN 'ambiguous'
                   WHEN link = own_url THEN 'self' WHEN fitting IS NULL THEN 'no_athlete'
                   ELSE 'completed' END AS outcome FROM fitted)
SELECT p.*, outcome FROM db_performance p LEFT JOIN judged USING (id)
UNION ALL
SELECT (SELECT max(id) FROM db_performance) + row_number() OVER (ORDER BY match_id), fitting,
       match_id, CASE result WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' ELSE 'D' END, 'added'
FROM judged WHERE outcome = 'completed'"""
