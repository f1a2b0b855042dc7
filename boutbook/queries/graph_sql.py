"""DuckDB reference SQL for the queries in ``graph``."""

BOUTS = """
WITH side AS (SELECT DISTINCT match_id, athlete_id, result FROM db_performance),
paired AS (FROM side QUALIFY count(*) OVER (PARTITION BY match_id) = 2),
named AS (FROM paired WHERE athlete_id IN (SELECT id FROM db_athlete WHERE name <> 'Unknown'))
SELECT m.id AS match_id, year, a.athlete_id AS a_id, b.athlete_id AS b_id,
       CASE WHEN a.result = 'W' AND b.result = 'L' THEN a.athlete_id
            WHEN a.result = 'L' AND b.result = 'W' THEN b.athlete_id END AS winner_id,
       coalesce(a.result = 'D' AND b.result = 'D', false) AS drawn
FROM named a JOIN named b ON a.match_id = b.match_id AND a.athlete_id < b.athlete_id
JOIN db_match m ON m.id = a.match_id"""

_FACED = f"""
bout AS ({BOUTS}),
faced AS (
    SELECT a_id AS me, b_id AS rival, winner_id FROM bout
    UNION ALL SELECT b_id, a_id, winner_id FROM bout),
met AS (
    SELECT me, rival, count(*) FILTER (WHERE winner_id = me) > 0 AS beat FROM faced GROUP BY ALL)"""

HEAD_TO_HEAD = f"""
SELECT a_id, b_id, count(*) AS bouts, count(*) FILTER (WHERE winner_id = a_id) AS a_wins,
       count(*) FILTER (WHERE winner_id = b_id) AS b_wins, bouts - a_wins - b_wins AS undecided,
       min(year) AS first_year, max(year) AS last_year,
       last(winner_id ORDER BY year NULLS FIRST, match_id) FILTER (WHERE winner_id IS NOT NULL)
           AS last_winner_id
FROM ({BOUTS}) GROUP BY a_id, b_id"""

STRENGTH_OF_SCHEDULE = f"""
WITH {_FACED},
rated AS (
    SELECT *, (SELECT avg(if(o.winner_id = o.me, 1, 0)) FROM faced o
               WHERE o.me = f.rival AND o.rival <> f.me) AS rate
    FROM faced f)
SELECT me AS athlete_id, count(*) AS bouts, count(*) FILTER (WHERE winner_id = me) AS wins,
       count(rate) AS rated_bouts, avg(rate) AS opponent_rate,
       avg(rate) FILTER (WHERE winner_id = me) AS beaten_rate
FROM rated GROUP BY me"""

COMMON_OPPONENTS = f"""
WITH {_FACED},
third AS (
    SELECT a.me, b.me AS rival, a.beat AS a_beat, b.beat AS b_beat
    FROM met a JOIN met b ON a.rival = b.rival AND a.me < b.me)
SELECT me AS a_id, rival AS b_id, count(a_beat) AS shared,
       count(*) FILTER (WHERE a_beat AND NOT b_beat) AS a_only,
       count(*) FILTER (WHERE b_beat AND NOT a_beat) AS b_only,
       count(*) FILTER (WHERE a_beat AND b_beat) AS both_beat
FROM met LEFT JOIN third USING (me, rival) WHERE me < rival GROUP BY me, rival"""

SIMILAR_ATHLETES = f"""
WITH {_FACED},
sized AS (SELECT *, count(*) OVER (PARTITION BY me) AS n FROM met QUALIFY n >= 5)
SELECT a.me AS a_id, b.me AS b_id, count(*) AS shared, shared / (a.n + b.n - shared) AS similarity
FROM sized a JOIN sized b ON a.rival = b.rival AND a.me < b.me
GROUP BY a.me, b.me, a.n, b.n HAVING 5 * shared >= 2 * (a.n + b.n - shared)"""

OPPONENT_COMPONENTS = f"""
WITH RECURSIVE {_FACED},
labelled(athlete_id, component_id) USING KEY (athlete_id) AS (
    SELECT id, id FROM db_athlete
    UNION ALL
    SELECT rival, min(l.component_id)
    FROM labelled l JOIN met ON me = l.athlete_id
    JOIN recurring.labelled known
      ON known.athlete_id = rival AND l.component_id < known.component_id
    GROUP BY rival)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled"""

WIN_CHAIN_DISTANCE = f"""
WITH RECURSIVE {_FACED},
best AS (SELECT me FROM faced WHERE winner_id = me GROUP BY me ORDER BY count(*) DESC, me LIMIT 1),
reached(athlete_id, hops, via_id) USING KEY (athlete_id) AS (
    SELECT me, 0, NULL::BIGINT FROM best
    UNION ALL
    SELECT rival, hops + 1, min(me) FROM reached JOIN met ON me = athlete_id AND beat
    WHERE rival NOT IN (SELECT athlete_id FROM recurring.reached) GROUP BY rival, hops)
SELECT * FROM reached"""
