"""DuckDB reference SQL for the queries in ``reports``."""

from boutbook.queries.common_sql import (
    FINISH_CONDITION,
    ROSTER,
    SUBMISSION_COUNT,
    MATCH_VALUE_COLUMNS,
    WIN_COUNT,
    count_where,
    match_history_sql,
    percent,
    records,
)

ATHLETE_RECORDS = f"SELECT * EXCLUDE (url) FROM {records()}"

RECORDS_CHART_DATA = f"""
SELECT * REPLACE (coalesce(sub_percent, 0) AS sub_percent) FROM ({ATHLETE_RECORDS})"""

RECORDS_DENSITY_GRID = f"""
SELECT least(floor(win_percent / 5) * 5, 95)::INTEGER AS win_bin,
       least(floor(sub_percent / 5) * 5, 95)::INTEGER AS sub_bin,
       count(*) AS athletes, sum(c.wins)::BIGINT AS wins, sum(subs)::BIGINT AS subs,
       first(id ORDER BY c.wins DESC, id) AS top_id,
       first(name ORDER BY c.wins DESC, id) AS top_name
FROM ({RECORDS_CHART_DATA}) c GROUP BY 1, 2"""

WINS_VS_FINISHES_TREND = f"""
WITH point AS (
    SELECT year, {WIN_COUNT} / count(*) AS x, {SUBMISSION_COUNT} / {WIN_COUNT} AS y
    FROM {match_history_sql()} WHERE url <> '' AND year IS NOT NULL
    GROUP BY id, year HAVING count(*) >= 5 AND {WIN_COUNT} > 0)
SELECT year, count(*) AS athletes,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM point GROUP BY year"""

SPECIALISTS_EVERY_METHOD = f"""
WITH won AS (SELECT * FROM {match_history_sql()} WHERE result = 'W'),
by_method AS (SELECT id, method, count(*) AS submissions FROM won GROUP BY id, method)
SELECT method, name, id, wins, submissions, win_percent,
       {percent("submissions", "wins")} AS sub_percent
FROM {records()} JOIN by_method USING (id)
WHERE method IS NOT NULL AND wins > 10 AND submissions > 1
  AND id IN (SELECT id FROM won WHERE {FINISH_CONDITION})"""

SUBMISSION_SPECIALISTS = f"""
SELECT * EXCLUDE (method) FROM ({SPECIALISTS_EVERY_METHOD}) WHERE method = 'Armbar'"""

SUBMISSION_FREQUENCY = f"""
SELECT method, count(*) AS num_occurrences,
       (row_number() OVER (ORDER BY method))::INTEGER AS position
FROM db_match WHERE {FINISH_CONDITION} GROUP BY method HAVING count(*) > 40"""

SUBMISSION_OPTIONS = f"""
SELECT method, method || ' (' || num_occurrences || ')' AS label,
       '/submissions?submission=' || method AS link, position
FROM ({SUBMISSION_FREQUENCY})"""

SUBMISSION_TRENDS = f"""
WITH yearly AS (
    SELECT year, method, count(*) AS num_occurrences,
           count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
           (rank() OVER (PARTITION BY year ORDER BY count(*) DESC))::INTEGER AS year_rank
    FROM db_match WHERE {FINISH_CONDITION} AND year IS NOT NULL GROUP BY year, method)
SELECT y.*, CASE WHEN y.year::BIGINT - 1 IN (SELECT year FROM yearly)
                 THEN y.share - coalesce(b.share, 0) END AS share_change
FROM yearly y LEFT JOIN yearly b ON b.method = y.method AND b.year = y.year::BIGINT - 1"""

SIGNATURE_SUBMISSIONS = f"""
WITH tally AS (
    SELECT id, result, method, count(*) AS n FROM {match_history_sql()}
    WHERE {FINISH_CONDITION} AND result IN ('W', 'L') GROUP BY ALL),
side AS (
    SELECT id, result, sum(n)::BIGINT AS total, count(*) AS methods, max(n) AS most,
           first(method ORDER BY n DESC, method) AS commonest
    FROM tally GROUP BY id, result)
SELECT id AS athlete_id, coalesce(w.total, 0) AS finish_wins, coalesce(l.total, 0) AS finish_losses,
       coalesce(w.methods, 0) AS techniques,
       w.commonest AS best_method, coalesce(w.most, 0) AS best_count,
       l.commonest AS worst_method, coalesce(l.most, 0) AS worst_count
FROM (FROM side WHERE result = 'W') w FULL JOIN (FROM side WHERE result = 'L') l USING (id)"""

FINISH_WINS_PER_ATHLETE = f"""
SELECT name, id, count(*) AS total_submissions
FROM {match_history_sql()} WHERE result = 'W' AND {FINISH_CONDITION} GROUP BY name, id"""

_FINISH_WHEN_TIDIED = FINISH_CONDITION.lower().replace(
    "method", "lower(trim(method, ' '))"
)

METHOD_CATALOG = f"""
WITH tally AS (SELECT method, count(*) AS match_count FROM db_match GROUP BY method)
SELECT *, CASE WHEN method IS NULL THEN 'missing' WHEN {FINISH_CONDITION} THEN 'finish'
               WHEN method LIKE 'Pts:%' THEN 'score' WHEN method LIKE 'EBI%' THEN 'overtime'
               ELSE 'other' END AS kind,
       kind = 'finish' AND (trim(method, ' ') = '' OR NOT {_FINISH_WHEN_TIDIED}) AS suspect
FROM tally"""

MATCH_HISTORY_TABLE = f"""
SELECT performance_id, id AS athlete_id, name, match_id, {MATCH_VALUE_COLUMNS}, result,
       coalesce(url <> '', false) AS has_page, coalesce(result = 'W', false) AS is_win,
       is_win AND (method IS NULL OR {FINISH_CONDITION}) AS is_finish_win
FROM {match_history_sql()}"""

CAREER_BY_YEAR = f"""
WITH season AS (
    SELECT id AS athlete_id, year, count(*) AS total_matches, {WIN_COUNT} AS wins, {SUBMISSION_COUNT} AS subs
    FROM {match_history_sql()} WHERE year IS NOT NULL GROUP BY id, year)
SELECT *, (sum(total_matches) OVER so_far)::BIGINT AS career_matches,
       (sum(wins) OVER so_far)::BIGINT AS career_wins,
       {percent("career_wins", "career_matches")} AS career_win_percent,
       year::BIGINT - lag(year) OVER so_far - 1 AS years_off
FROM season WINDOW so_far AS (PARTITION BY athlete_id ORDER BY year)"""

WINNING_STREAKS = f"""
WITH marked AS (
    SELECT id, year, result, {count_where("result IS DISTINCT FROM 'W'")}
               OVER (PARTITION BY id ORDER BY year, match_id, performance_id) AS setbacks
    FROM {match_history_sql()} WHERE year IS NOT NULL),
run AS (
    SELECT id, setbacks, {WIN_COUNT} AS wins, min(year) FILTER (WHERE result = 'W') AS since,
           max(year) FILTER (WHERE result = 'W') AS until
    FROM marked GROUP BY id, setbacks)
SELECT id AS athlete_id, max(wins) AS longest_streak,
       first(since ORDER BY wins DESC, setbacks) AS from_year,
       first(until ORDER BY wins DESC, setbacks) AS to_year,
       first(wins ORDER BY setbacks DESC) AS current_streak
FROM run GROUP BY id"""

WEIGHT_CLASS_LEADERS = f"""
WITH total AS (
    SELECT year, weight, id AS athlete_id, name,
           {count_where("result = 'W' AND stage = 'F'")} AS titles, {WIN_COUNT} AS wins,
           count(*) AS total_matches
    FROM {match_history_sql()} WHERE url <> '' AND year IS NOT NULL AND weight IS NOT NULL GROUP BY ALL)
SELECT year, weight,
       (row_number() OVER (PARTITION BY year, weight
            ORDER BY titles DESC, wins DESC, total_matches, athlete_id))::INTEGER AS place,
       athlete_id, name, titles, wins, total_matches
FROM total WHERE wins > 0 QUALIFY place <= 10"""

TEAM_RECORDS = f"""
WITH member AS (
    SELECT url, team FROM {ROSTER} WHERE error IS NULL
    QUALIFY id = max(id) OVER (PARTITION BY url)),
record AS (SELECT * FROM {records()} QUALIFY id = max(id) OVER (PARTITION BY url)),
total AS (
    SELECT team, count(*) AS members, count(id) AS with_record,
           coalesce(sum(wins), 0)::BIGINT AS wins, coalesce(sum(subs), 0)::BIGINT AS subs,
           coalesce(sum(total_matches), 0)::BIGINT AS total_matches
    FROM member LEFT JOIN record USING (url) GROUP BY team)
SELECT *, {percent("wins", "total_matches")} AS win_percent,
       {percent("subs", "wins")} AS sub_percent
FROM total"""

FINISH_RATE_CUBE = f"""
SELECT grouping(year, competition, weight, stage)::INTEGER AS rolled_up,
       year, competition, weight, stage, count(*) AS match_count, {count_where(FINISH_CONDITION)} AS finishes,
       {percent("finishes", "match_count")} AS finish_percent
FROM db_match GROUP BY CUBE (year, competition, weight, stage) HAVING count(*) > 0"""

SCORE_MARGINS = """
WITH score AS (
    SELECT competition, year,
           regexp_extract(method, '^Pts: *([0-9]{1,3}) *x *([0-9]{1,3})(?:[^0-9]|$)',
                          ['a', 'b']) AS s
    FROM db_match WHERE method LIKE 'Pts:%'),
measured AS (
    SELECT *, abs(try_cast(s.a AS INTEGER) - try_cast(s.b AS INTEGER)) AS margin FROM score)
SELECT competition, year, count(margin) AS scored, count(*) - count(margin) AS unreadable,
       count(*) FILTER (WHERE margin = 0) AS level_scores, avg(margin) AS mean_margin,
       median(margin::DOUBLE) AS median_margin, max(margin) AS max_margin
FROM measured GROUP BY competition, year"""

EXACT_ATHLETES_PER_COMPETITION = """
SELECT ['year', 'competition', NULL, 'all'][grouping(competition, year) + 1] AS grain,
       competition, year, count(*) AS performances, count(DISTINCT athlete_id) AS athletes
FROM db_performance p JOIN db_match m ON m.id = p.match_id
WHERE athlete_id IS NOT NULL GROUP BY ROLLUP (competition, year)"""

SORTED_MEASURES_BY_DEBUT = f"""
WITH debut AS (SELECT id, min(year) AS debut_year FROM {match_history_sql()} GROUP BY id),
wide AS (
    SELECT debut_year, win_percent, sub_percent, total_matches::DOUBLE AS total_matches
    FROM {records()} JOIN debut USING (id))
SELECT debut_year, measure, list(amount ORDER BY amount)
FROM wide UNPIVOT (amount FOR measure IN (win_percent, sub_percent, total_matches))
GROUP BY debut_year, measure"""
