"""Independent DuckDB SQL for spells, tandem pairs, dot-ball pressure, shrunk
matchups, venue-adjusted impact and the chase pressure swing, used to test
the Spark jobs in ``pressure``.

Each query reads a view named ``deliveries`` and first keeps the latest
received version of each delivery.  Streak lengths are found with correlated
subqueries rather than running window frames.
"""

from __future__ import annotations

from lengthball.plans.clean_sql import UPSERT_DELIVERIES_SQL
from lengthball.plans.expected_sql import CREDITED, ENRICHED_CTE, cents, phase_sql, r2

# The latest version of each delivery; rows equal in key and received_at are equal.
LATEST_CTE = """
latest AS (
  SELECT DISTINCT d.* FROM deliveries d
  WHERE d.received_at = (SELECT max(x.received_at) FROM deliveries x
                         WHERE x.match_id = d.match_id AND x.innings = d.innings AND x.ball_seq = d.ball_seq))
"""

PER_OVER_CTE = f"""
ov AS (
  SELECT match_id, innings, bowler, CAST(floor("over") AS INTEGER) AS over_num,
         count(*) FILTER (WHERE coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0) AS balls,
         sum(runs_of_bat + extras - legbyes - byes) AS runs,
         count(*) FILTER (WHERE wicket_type IN {CREDITED}) AS wickets
  FROM latest GROUP BY match_id, innings, bowler, CAST(floor("over") AS INTEGER))
"""

BOWLER_SPELLS_SQL = f"""
WITH {LATEST_CTE}, {PER_OVER_CTE},
marked AS (
  SELECT o.*, CASE WHEN EXISTS (SELECT 1 FROM ov p WHERE p.match_id = o.match_id AND p.innings = o.innings
                                AND p.bowler = o.bowler AND p.over_num BETWEEN o.over_num - 2 AND o.over_num - 1)
                   THEN 0 ELSE 1 END AS starts
  FROM ov o),
numbered AS (
  SELECT m.*, (SELECT sum(s.starts) FROM marked s WHERE s.match_id = m.match_id AND s.innings = m.innings
               AND s.bowler = m.bowler AND s.over_num <= m.over_num) AS spell_no
  FROM marked m)
SELECT match_id, innings, bowler, spell_no, min(over_num) AS first_over, max(over_num) AS last_over,
       count(*) AS overs, sum(balls) AS balls, coalesce(sum(runs), 0) AS runs, sum(wickets) AS wickets,
       {r2('6 * coalesce(sum(runs), 0)', 'sum(balls)')} AS economy
FROM numbered GROUP BY match_id, innings, bowler, spell_no
"""

DOT_BALL_PRESSURE_SQL = f"""
WITH {LATEST_CTE},
b AS (
  SELECT match_id, innings, bowler, ball_seq, (runs_of_bat = 0 AND extras = 0) AS dot,
         coalesce(wicket_type IN {CREDITED}, false) AS credited
  FROM latest),
r AS (
  SELECT b.*,
         (SELECT count(*) FROM b x WHERE x.match_id = b.match_id AND x.innings = b.innings AND x.bowler = b.bowler
            AND x.ball_seq < b.ball_seq
            AND x.ball_seq > coalesce((SELECT max(y.ball_seq) FROM b y
                                       WHERE y.match_id = b.match_id AND y.innings = b.innings
                                         AND y.bowler = b.bowler AND y.ball_seq < b.ball_seq AND NOT y.dot),
                                      -2147483648)) AS dots_before,
         dot AND NOT coalesce((SELECT z.dot FROM b z
                               WHERE z.match_id = b.match_id AND z.innings = b.innings AND z.bowler = b.bowler
                                 AND z.ball_seq > b.ball_seq ORDER BY z.ball_seq LIMIT 1), false) AS ends
  FROM b)
SELECT bowler, count(*) AS balls, count(*) FILTER (WHERE dot) AS dots,
       count(*) FILTER (WHERE ends AND dots_before + 1 >= 3) AS dot_streaks,
       coalesce(max(CASE WHEN ends THEN dots_before + 1 END), 0) AS longest_dot_streak,
       count(*) FILTER (WHERE dots_before >= 3) AS pressure_balls,
       count(*) FILTER (WHERE dots_before >= 3 AND credited) AS pressure_wickets,
       count(*) FILTER (WHERE dots_before < 3) AS other_balls,
       count(*) FILTER (WHERE dots_before < 3 AND credited) AS other_wickets,
       {r2('100 * count(*) FILTER (WHERE dots_before >= 3 AND credited)',
           'count(*) FILTER (WHERE dots_before >= 3)')} AS pressure_wicket_pct,
       {r2('100 * count(*) FILTER (WHERE dots_before < 3 AND credited)',
           'count(*) FILTER (WHERE dots_before < 3)')} AS other_wicket_pct
FROM r GROUP BY bowler
"""

MATCHUP_RATINGS_SQL = f"""
WITH {LATEST_CTE},
p AS (
  SELECT bowler, striker, count(*) AS balls, sum(runs_of_bat) AS runs,
         count(*) FILTER (WHERE wicket_type IN {CREDITED} AND player_dismissed = striker) AS dismissals
  FROM latest GROUP BY bowler, striker),
t AS (SELECT bowler, sum(runs) / sum(balls) AS rpb, sum(dismissals) / sum(balls) AS dpb FROM p GROUP BY bowler)
SELECT p.bowler, p.striker, p.balls, p.runs, p.dismissals,
       round(t.rpb * 100, 2) AS bowler_strike_rate,
       {r2('100 * p.runs', 'p.balls')} AS strike_rate,
       round((p.runs + 30 * t.rpb) / (p.balls + 30) * 100, 2) AS shrunk_strike_rate,
       round((p.dismissals + 30 * t.dpb) / (p.balls + 30) * 100, 2) AS shrunk_dismissals_per_100
FROM p JOIN t ON p.bowler = t.bowler
"""

VENUE_ADJUSTED_IMPACT_SQL = f"""
WITH {LATEST_CTE},
ov AS (
  SELECT match_id, innings, venue, bowler, CAST(floor("over") AS INTEGER) AS over_num,
         {phase_sql('CAST(floor("over") AS INTEGER)')} AS phase,
         sum(runs_of_bat + extras) AS team, sum(runs_of_bat + extras - legbyes - byes) AS charged
  FROM latest WHERE innings IN (1, 2) AND venue IS NOT NULL
  GROUP BY match_id, innings, venue, bowler, CAST(floor("over") AS INTEGER)),
base AS (
  SELECT venue, innings, phase, sum(team) / count(DISTINCT (match_id, over_num)) AS rate
  FROM ov WHERE phase IS NOT NULL GROUP BY venue, innings, phase)
SELECT o.bowler, o.innings, o.phase, count(DISTINCT o.match_id) AS matches, count(*) AS overs_bowled,
       coalesce(sum(o.charged), 0) AS runs_conceded,
       round(sum(b.rate) / count(*), 2) AS venue_baseline,
       {r2('coalesce(sum(o.charged), 0)', 'count(*)')} AS bowler_economy,
       round((sum(b.rate) - coalesce(sum(o.charged), 0)) / count(*), 2) AS impact
FROM ov o JOIN base b ON o.venue = b.venue AND o.innings = b.innings AND o.phase = b.phase
GROUP BY o.bowler, o.innings, o.phase
"""

BOWLING_PAIRS_SQL = f"""
WITH {LATEST_CTE}, {PER_OVER_CTE},
single AS (
  SELECT o.* FROM ov o
  WHERE (SELECT count(*) FROM ov s WHERE s.match_id = o.match_id AND s.innings = o.innings
         AND s.over_num = o.over_num) = 1),
seq AS (
  SELECT *, lag(bowler) OVER w AS partner, lag(over_num) OVER w AS p_over,
         lag(balls) OVER w AS p_balls, lag(runs) OVER w AS p_runs, lag(wickets) OVER w AS p_wickets
  FROM single WINDOW w AS (PARTITION BY match_id, innings ORDER BY over_num)),
linked AS (SELECT *, coalesce(over_num = p_over + 1 AND bowler <> partner, false) AS link FROM seq),
started AS (
  SELECT *, link AND NOT coalesce(lag(link) OVER w AND lag(partner) OVER w = bowler, false) AS start
  FROM linked WINDOW w AS (PARTITION BY match_id, innings ORDER BY over_num)),
numbered AS (
  SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY match_id, innings ORDER BY over_num
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
  FROM started),
parts AS (
  SELECT match_id, innings, stretch, least(bowler, partner) AS a, greatest(bowler, partner) AS b,
         balls, runs, wickets FROM numbered WHERE link
  UNION ALL
  SELECT match_id, innings, stretch, least(bowler, partner), greatest(bowler, partner),
         p_balls, p_runs, p_wickets FROM numbered WHERE link AND start),
st AS (
  SELECT match_id, innings, stretch, a, b, count(*) AS overs, sum(balls) AS balls, sum(runs) AS runs,
         sum(wickets) AS wickets
  FROM parts GROUP BY match_id, innings, stretch, a, b)
SELECT a AS bowler_a, b AS bowler_b, count(*) AS stretches, count(DISTINCT match_id) AS matches,
       sum(overs) AS overs, sum(balls) AS balls, coalesce(sum(runs), 0) AS runs, sum(wickets) AS wickets,
       {r2('6 * coalesce(sum(runs), 0)', 'sum(balls)')} AS economy
FROM st GROUP BY a, b
"""

# The chase state of the rating SQL over the latest versions, each over's rate
# joined to the next over's; the name ``deliveries`` is rebound for the query.
CHASE_PRESSURE_SWING_SQL = f"""
WITH deliveries AS ({UPSERT_DELIVERIES_SQL}), {ENRICHED_CTE},
sw AS (SELECT a.match_id, a.over_num, CAST(b.required_rr - a.required_rr AS DECIMAL(9,2)) AS swing
       FROM chase_rates a LEFT JOIN chase_rates b ON b.match_id = a.match_id AND b.over_num = a.over_num + 1),
bo AS (SELECT DISTINCT match_id, over_num, bowler FROM d0 WHERE innings = 2)
SELECT bo.bowler, count(DISTINCT bo.match_id) AS matches, count(*) AS overs,
       count(sw.swing) AS overs_with_swing, CAST(sum(sw.swing) AS DECIMAL(18,2)) AS total_swing,
       {r2(f"sum({cents('sw.swing')})", '100 * count(sw.swing)')} AS mean_swing
FROM bo JOIN sw ON sw.match_id = bo.match_id AND sw.over_num = bo.over_num
GROUP BY bo.bowler
"""

# Here the worked-out tables are those over the latest versions.
CHASE_PRESSURE_SWING_SQL = CHASE_PRESSURE_SWING_SQL.replace("chase_rates", "latest_chase_rates")
