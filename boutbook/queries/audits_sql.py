"""DuckDB reference SQL for the queries in ``audits``."""

from boutbook.queries.common_sql import (
    VALID_MATCHES,
    TYPED_MATCHES,
    MATCH_VALUE_COLUMNS,
    WIN_COUNT,
    valid_rows_ctes,
    count_where,
    cast_integer_sql,
    records,
)
from boutbook.schemas import MATCH_FIELDS

COERCE_MATCH_TYPES = f"SELECT * FROM {TYPED_MATCHES}"

CHECK_KEYS = f"""
WITH keyed AS (
    SELECT snapshot, 'athlete' AS table_name, id FROM snap_athlete
    UNION ALL SELECT snapshot, 'match', id FROM {TYPED_MATCHES})
SELECT snapshot, table_name,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'duplicate_id' END AS violation,
       id, count(*) AS row_count
FROM keyed GROUP BY snapshot, table_name, id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT snapshot, 'athlete', 'null_name', id, count(*)
FROM snap_athlete WHERE name IS NULL GROUP BY snapshot, id"""

CHECK_FOREIGN_KEYS = f"""
SELECT snapshot, 'athlete' AS parent, athlete_id::VARCHAR AS missing_id, count(*) AS row_count
FROM snap_performance p ANTI JOIN snap_athlete a ON a.snapshot = p.snapshot AND a.id = athlete_id
WHERE athlete_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT snapshot, 'match', match_id, count(*)
FROM snap_performance p
ANTI JOIN {TYPED_MATCHES} m ON m.snapshot = p.snapshot AND m.id = {cast_integer_sql("match_id")}
WHERE match_id IS NOT NULL GROUP BY ALL"""

SNAPSHOT_CATALOG = f"""
WITH named AS (
    SELECT snapshot FROM snap_athlete UNION SELECT snapshot FROM snap_match
    UNION SELECT snapshot FROM snap_performance UNION SELECT snapshot FROM snap_events),
sized AS (
    SELECT snapshot,
           (SELECT count(*) FROM snap_athlete WHERE snapshot = n.snapshot) AS athlete_rows,
           (SELECT count(*) FROM snap_match WHERE snapshot = n.snapshot) AS match_rows,
           (SELECT count(*) FROM snap_performance WHERE snapshot = n.snapshot) AS performance_rows,
           (SELECT max(finished_at) AT TIME ZONE 'UTC' FROM snap_events WHERE snapshot = n.snapshot)
               AS finished_at
    FROM named n WHERE snapshot <> ''),
mistyped AS (
    SELECT snapshot FROM {TYPED_MATCHES} WHERE error IS NOT NULL
    UNION SELECT snapshot FROM snap_performance
          WHERE match_id IS NOT NULL AND {cast_integer_sql("match_id")} IS NULL)
SELECT *, CASE WHEN finished_at IS NULL THEN 'unfinished'
               WHEN 0 IN (athlete_rows, match_rows, performance_rows) THEN 'incomplete'
               WHEN snapshot IN (FROM mistyped) THEN 'bad_types'
               WHEN snapshot IN (SELECT snapshot FROM ({CHECK_KEYS})) THEN 'bad_keys'
               WHEN snapshot IN (SELECT snapshot FROM ({CHECK_FOREIGN_KEYS})) THEN 'bad_references'
               ELSE 'loadable' END AS status
FROM sized"""

MATCH_CONFLICTS = f"""
WITH printed AS (
    SELECT snapshot, id, unnest({list(MATCH_FIELDS)}) AS field,
           unnest([year_text, competition, method, stage, weight]) AS text
    FROM {TYPED_MATCHES} WHERE id IS NOT NULL),
tally AS (SELECT *, count(*) AS n FROM printed GROUP BY ALL)
SELECT snapshot, id, field, count(*) AS variants,
       first(text ORDER BY n DESC, text NULLS LAST) AS top_value, max(n) AS top_rows
FROM tally GROUP BY snapshot, id, field HAVING count(*) > 1"""

MATCH_PAIRING_AUDIT = f"""
SELECT m.id AS match_id, count(p.id) AS sides, {WIN_COUNT} AS wins,
       {count_where("result = 'L'")} AS losses,
       CASE WHEN sides = 0 THEN 'no_sides' WHEN sides = 1 THEN 'one_side'
            WHEN sides > 2 THEN 'extra_sides' WHEN count(athlete_id) < 2 THEN 'null_athlete'
            WHEN count(DISTINCT athlete_id) = 1 THEN 'same_athlete'
            WHEN string_agg(coalesce(result, '?'), '/' ORDER BY result) NOT IN ('L/W', 'D/D')
                THEN 'bad_results' END AS problem
FROM db_match m LEFT JOIN db_performance p ON p.match_id = m.id
GROUP BY m.id HAVING problem IS NOT NULL"""

_SHOWN = ", ".join(
    f"if(n.id IS NULL, o.{field}, n.{field}) AS {field}" for field in MATCH_FIELDS
)
_DIFFERING = ", ".join(
    f"if(o.{f} IS DISTINCT FROM n.{f}, '{f}', NULL)" for f in MATCH_FIELDS
)

SNAPSHOT_MATCH_DIFF = f"""
WITH sound AS (FROM {VALID_MATCHES})
SELECT coalesce(n.id, o.id) AS id, {_SHOWN},
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',', {_DIFFERING}) END AS changed_fields
FROM (FROM sound WHERE snapshot = '2025-03-01') o
FULL JOIN (FROM sound WHERE snapshot = '2025-04-01') n ON n.id = o.id
WHERE changed_fields IS DISTINCT FROM ''"""


def canonical_athletes_sql(athletes: str) -> str:
    return f"""(
        FROM (SELECT *, if(url <> '', 'url', 'name') AS key_kind,
                     if(url <> '', url, name) AS key_value
              FROM {athletes} WHERE id IS NOT NULL AND name IS NOT NULL)
        QUALIFY row_number() OVER (
            PARTITION BY key_kind, key_value ORDER BY id DESC, name, nickname NULLS LAST) = 1)"""


ATHLETE_ID_CROSSWALK = f"""
SELECT key_kind, key_value, o.id AS old_id, n.id AS new_id, o.name AS old_name, n.name AS new_name,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.name = n.name THEN 'kept' ELSE 'renamed' END AS status
FROM {canonical_athletes_sql("(FROM snap_athlete WHERE snapshot = '2025-03-01')")} o
FULL JOIN {canonical_athletes_sql("(FROM snap_athlete WHERE snapshot = '2025-04-01')")} n
USING (key_kind, key_value)"""

MATCH_VERSION_HISTORY = f"""
WITH calendar AS (SELECT ['2025-03-01', '2025-04-01', '2025-05-01'] AS months),
placed AS (SELECT *, list_position(months, snapshot) AS step FROM {VALID_MATCHES}, calendar),
island AS (
    SELECT *, step - row_number() OVER (PARTITION BY id, {MATCH_VALUE_COLUMNS} ORDER BY step) AS run
    FROM placed WHERE step > 0)
SELECT id, {MATCH_VALUE_COLUMNS},
       (row_number() OVER (PARTITION BY id ORDER BY min(step)))::INTEGER AS version_no,
       months[min(step)] AS valid_from, months[max(step) + 1] AS valid_to
FROM island GROUP BY id, {MATCH_VALUE_COLUMNS}, run, months"""

RECORD_CHANGES = f"""
WITH {valid_rows_ctes("2025-04-01")},
o AS (FROM {records()} QUALIFY id = max(id) OVER (PARTITION BY url)),
n AS (FROM {records("ok_")} QUALIFY id = max(id) OVER (PARTITION BY url))
SELECT url, coalesce(n.name, o.name) AS name, o.wins AS old_wins, n.wins AS new_wins,
       o.subs AS old_subs, n.subs AS new_subs,
       o.total_matches AS old_total_matches, n.total_matches AS new_total_matches,
       o.win_percent AS old_win_percent, n.win_percent AS new_win_percent
FROM o FULL JOIN n USING (url)
WHERE [o.wins, o.subs, o.total_matches] IS DISTINCT FROM [n.wins, n.subs, n.total_matches]"""


def _field_value_counts_sql(prefix: str, scope: str) -> str:
    """Build a subquery for the value frequencies of each match and performance field."""
    table_by_field = {field: "match" for field in MATCH_FIELDS} | {
        "result": "performance"
    }
    unpivot_sql = " UNION ALL ".join(
        f"SELECT {scope} '{field}' AS field, {field}::VARCHAR AS value FROM {prefix}{table}"
        for field, table in table_by_field.items()
    )
    return f"""(
        SELECT *, n / sum(n) OVER (PARTITION BY {scope} field) AS share
        FROM (SELECT *, count(*) AS n FROM ({unpivot_sql}) GROUP BY ALL))"""


SNAPSHOT_DRIFT_REPORT = f"""
WITH offered AS {_field_value_counts_sql("snap_", "snapshot,")},
stored AS (
    FROM {_field_value_counts_sql("db_", "")}
    JOIN (SELECT DISTINCT snapshot, field FROM offered) USING (field))
SELECT coalesce(o.snapshot, s.snapshot) AS snapshot, coalesce(o.field, s.field) AS field,
       sum(o.n)::BIGINT AS row_count, coalesce(sum(s.n), 0)::BIGINT AS live_rows,
       sum(if(o.value <> '', 0, coalesce(o.n, 0)))::BIGINT AS missing_rows,
       sum(if(s.n IS NULL, o.n, 0))::BIGINT AS unseen_rows,
       first(o.value ORDER BY o.n DESC, o.value) FILTER (s.n IS NULL AND o.value IS NOT NULL)
           AS top_unseen,
       if(count(s.n) > 0, sum(abs(coalesce(o.share, 0) - coalesce(s.share, 0))) / 2, NULL)
           AS distance
FROM offered o FULL JOIN stored s
    ON o.snapshot = s.snapshot AND o.field = s.field AND o.value IS NOT DISTINCT FROM s.value
GROUP BY 1, 2"""
