"""Independent DuckDB SQL stating what the audit and report tables hold, used
to test the Spark jobs in ``audits``.

Each query reads views named ``deliveries``, ``batter_averages`` and
``venue_details``.
"""

from __future__ import annotations

from lengthball.plans.expected_sql import CREDITED, ENRICHED_CTE, UNMATCHED_BATTERS_SQL, r2

MATCH_SCORECARD_SQL = """
SELECT match_id, innings, min(season) AS season, min(venue) AS venue,
       min(batting_team) AS batting_team, min(bowling_team) AS bowling_team,
       sum(runs_of_bat + extras) AS runs,
       count(*) FILTER (WHERE wicket_type IS NOT NULL AND wicket_type <> 'retired hurt') AS wickets,
       count(*) FILTER (WHERE coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0) AS legal_balls,
       max("over") AS last_label, max(final_or_needed_score) AS stated_score, count(*) AS deliveries
FROM deliveries
GROUP BY match_id, innings
"""

BOWLING_FIGURES_SQL = f"""
WITH g AS (
  SELECT match_id, innings, bowler,
         count(*) FILTER (WHERE coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0) AS balls,
         sum(runs_of_bat + extras - legbyes - byes) AS runs,
         count(*) FILTER (WHERE wicket_type IN {CREDITED}) AS wickets,
         count(*) FILTER (WHERE runs_of_bat = 0 AND extras = 0) AS dots
  FROM deliveries GROUP BY match_id, innings, bowler)
SELECT match_id, innings, bowler, balls, runs, wickets, dots, {r2('6 * runs', 'balls')} AS economy
FROM g
"""

BOWLER_BATTER_MATCHUPS_SQL = f"""
WITH g AS (
  SELECT bowler, striker, count(*) AS balls, sum(runs_of_bat) AS runs,
         count(*) FILTER (WHERE runs_of_bat = 0 AND extras = 0) AS dots,
         count(*) FILTER (WHERE wicket_type IN {CREDITED} AND player_dismissed = striker) AS dismissals
  FROM deliveries GROUP BY bowler, striker)
SELECT bowler, striker, balls, runs, dots, dismissals, {r2('100 * runs', 'balls')} AS strike_rate
FROM g
"""

UNMAPPED_VENUES_SQL = """
SELECT venue, count(*) AS deliveries, count(DISTINCT match_id) AS matches
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM venue_details v WHERE v.venue_name = d.venue)
GROUP BY venue
"""

DUPLICATE_BATTER_ENTRIES_SQL = """
SELECT Player, count(*) AS entries, list_sort(list_distinct(list(Average))) AS averages,
       count(*) FILTER (WHERE Average IS NULL) AS null_entries
FROM batter_averages
GROUP BY Player
HAVING count(*) > 1
"""

LATE_DELIVERIES_SQL = """
SELECT DISTINCT match_id, innings, ball_seq, received_at, ball_time,
       CAST(floor((epoch_us(received_at) - epoch_us(ball_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM deliveries
WHERE epoch_us(received_at) - epoch_us(ball_time) > CAST(3600 AS BIGINT) * 1000000
"""

DELIVERY_CORRECTIONS_SQL = """
SELECT match_id, innings, ball_seq, count(DISTINCT received_at) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       arg_min(runs_of_bat, received_at) AS first_runs_of_bat,
       arg_max(runs_of_bat, received_at) AS last_runs_of_bat
FROM deliveries
GROUP BY match_id, innings, ball_seq
HAVING count(DISTINCT received_at) > 1
"""

BATTER_DISMISSAL_PROFILE_SQL = f"""
WITH d AS (
  SELECT player_dismissed, bowler,
         CASE WHEN wicket_type = 'hit wicket' THEN 'hitwicket' ELSE wicket_type END AS wt
  FROM deliveries WHERE wicket_type IS NOT NULL AND player_dismissed IS NOT NULL)
SELECT player_dismissed, wt AS wicket_type, count(*) AS dismissals, count(DISTINCT bowler) AS bowlers,
       wt IN {CREDITED} AS credited
FROM d
GROUP BY player_dismissed, wt
"""

DUPLICATE_VENUE_ENTRIES_SQL = """
SELECT venue_name, count(*) AS entries, list_sort(list_distinct(list(pitch_surface_type))) AS surfaces,
       min(pitch_surface_type) AS chosen_surface
FROM venue_details
GROUP BY venue_name
HAVING count(*) > 1
"""

WICKET_TYPE_SPELLINGS_SQL = f"""
SELECT wicket_type, count(*) AS "rows",
       CASE WHEN wicket_type = 'hit wicket' THEN 'hitwicket' ELSE wicket_type END AS normalized,
       wicket_type IN {CREDITED} AS credited
FROM deliveries
WHERE wicket_type IS NOT NULL
GROUP BY wicket_type
"""

DERIVED_BATTER_AVERAGES_SQL = f"""
WITH names AS (
  SELECT striker AS batter FROM deliveries WHERE striker IS NOT NULL
  UNION SELECT non_striker FROM deliveries WHERE non_striker IS NOT NULL
  UNION SELECT player_dismissed FROM deliveries WHERE player_dismissed IS NOT NULL),
bat AS (
  SELECT striker AS batter, sum(runs_of_bat) AS runs,
         count(*) FILTER (WHERE coalesce(wides, 0) = 0) AS balls
  FROM deliveries GROUP BY striker),
outs AS (
  SELECT player_dismissed AS batter, count(*) AS dismissals FROM deliveries
  WHERE wicket_type IS NOT NULL AND wicket_type <> 'retired hurt' GROUP BY player_dismissed),
seen AS (
  SELECT batter, count(DISTINCT CAST(match_id AS VARCHAR) || '-' || CAST(innings AS VARCHAR)) AS innings
  FROM (SELECT striker AS batter, match_id, innings FROM deliveries
        UNION ALL SELECT non_striker, match_id, innings FROM deliveries)
  GROUP BY batter)
SELECT n.batter, coalesce(seen.innings, 0) AS innings, coalesce(bat.runs, 0) AS runs,
       coalesce(bat.balls, 0) AS balls, coalesce(outs.dismissals, 0) AS dismissals,
       {r2('coalesce(bat.runs, 0)', 'coalesce(outs.dismissals, 0)')} AS average
FROM names n LEFT JOIN bat USING (batter) LEFT JOIN outs USING (batter) LEFT JOIN seen USING (batter)
"""

TARGET_CONSISTENCY_AUDIT_SQL = """
WITH f AS (
  SELECT match_id, sum(runs_of_bat + extras) AS first_total, max(final_or_needed_score) AS stated_first
  FROM deliveries WHERE innings = 1 GROUP BY match_id),
s AS (
  SELECT match_id, max(final_or_needed_score) AS stated_target
  FROM deliveries WHERE innings = 2 GROUP BY match_id)
SELECT match_id, first_total, stated_first, stated_target,
       stated_first <> first_total AS total_mismatch, stated_target <> stated_first + 1 AS target_mismatch
FROM f JOIN s USING (match_id)
"""

LABEL_ANOMALIES_SQL = """
WITH d AS (
  SELECT *, floor("over") AS o, round(10 * ("over" - floor("over"))) AS b FROM deliveries)
SELECT DISTINCT match_id, innings, ball_seq, received_at, "over",
       CASE WHEN o NOT BETWEEN 0 AND 19 THEN 'over' WHEN b NOT BETWEEN 1 AND 6 THEN 'ball' ELSE 'innings' END
         AS reason
FROM d
WHERE o NOT BETWEEN 0 AND 19 OR b NOT BETWEEN 1 AND 6 OR innings NOT BETWEEN 1 AND 4
"""

REQUIRED_RATE_EXTREMES_SQL = f"""
WITH {ENRICHED_CTE},
c AS (SELECT DISTINCT match_id, bowler, over_num, runs_needed_before_over, required_rr FROM e WHERE innings = 2)
SELECT match_id, bowler, over_num, CASE WHEN required_rr = 36 THEN 'cap' ELSE 'negative' END AS kind,
       required_rr, runs_needed_before_over
FROM c
WHERE required_rr = 36 OR required_rr < 0
"""

TEAM_BOWLING_IMPACT_SQL = f"""
WITH {ENRICHED_CTE},
g AS (
  SELECT bowling_team, season, innings,
         count(DISTINCT CAST(match_id AS VARCHAR) || '-' || CAST(over_num AS VARCHAR)) AS overs,
         sum(conc) AS runs_conceded,
         count(*) FILTER (WHERE wicket_type IN {CREDITED}) AS credited_wickets
  FROM d0 WHERE innings IN (1, 2) GROUP BY bowling_team, season, innings),
imp AS (
  SELECT bowling_team, season, sum(CAST(over_impact * 100 AS BIGINT)) AS s, count(over_impact) AS n
  FROM (SELECT DISTINCT bowling_team, season, match_id, bowler, over_num, over_impact FROM e WHERE innings = 2)
  GROUP BY bowling_team, season)
SELECT g.bowling_team, g.season, g.innings, overs, runs_conceded, {r2('runs_conceded', 'overs')} AS economy,
       credited_wickets, {r2('imp.s', 'imp.n * 100')} AS avg_over_impact
FROM g LEFT JOIN imp ON g.innings = 2 AND imp.bowling_team = g.bowling_team AND imp.season = g.season
"""

SURFACE_PHASE_ECONOMY_SQL = f"""
WITH {ENRICHED_CTE},
g AS (
  SELECT pitch_surface_type, innings, phase, count(DISTINCT match_id) AS matches,
         count(DISTINCT CAST(match_id AS VARCHAR) || '-' || CAST(over_num AS VARCHAR)) AS overs,
         sum(conc) AS runs_conceded,
         count(*) FILTER (WHERE wicket_type IN {CREDITED}) AS credited_wickets
  FROM e WHERE innings IN (1, 2) GROUP BY pitch_surface_type, innings, phase)
SELECT pitch_surface_type, innings, phase, matches, overs, runs_conceded,
       {r2('runs_conceded', 'overs')} AS economy, credited_wickets
FROM g
"""

SHARED_OVERS_SQL = """
SELECT match_id, innings, CAST(floor("over") AS INTEGER) AS over_num,
       list_sort(list_distinct(list(bowler))) AS bowlers, count(*) AS deliveries
FROM deliveries
GROUP BY match_id, innings, CAST(floor("over") AS INTEGER)
HAVING count(DISTINCT bowler) > 1
"""

# Every column of the feed, so that grouping by them groups exact copies.
FEED_COLUMNS = ("match_id, match_no, season, venue, innings, ball_seq, \"over\", batting_team, bowling_team, "
                "striker, non_striker, bowler, runs_of_bat, extras, wides, noballs, byes, legbyes, wicket_type, "
                "player_dismissed, final_or_needed_score, ball_time, received_at")

EXACT_DUPLICATE_DELIVERIES_SQL = f"""
SELECT match_id, innings, ball_seq, received_at, count(*) AS copies
FROM deliveries
GROUP BY {FEED_COLUMNS}
HAVING count(*) > 1
"""

# The surface is the smallest listed for the venue name; the score range comes
# from the row holding that surface (the smallest such range if listed twice).
VENUE_SCORING_BASELINES_SQL = f"""
WITH vs AS (SELECT venue_name, min(pitch_surface_type) AS surface FROM venue_details GROUP BY venue_name),
vr AS (
  SELECT v.venue_name, min(v.typical_score_range) AS typical_score_range
  FROM venue_details v JOIN vs ON v.venue_name = vs.venue_name AND v.pitch_surface_type = vs.surface
  GROUP BY v.venue_name),
g AS (
  SELECT venue, innings, count(DISTINCT match_id) AS matches, sum(runs_of_bat + extras) AS total_runs,
         count(DISTINCT (match_id, floor("over"))) AS overs
  FROM deliveries WHERE innings IN (1, 2) GROUP BY venue, innings)
SELECT g.venue, g.innings, vs.surface AS pitch_surface_type, vr.typical_score_range, g.matches,
       g.total_runs, g.overs, {r2('g.total_runs', 'g.overs')} AS runs_per_over,
       {r2('g.total_runs', 'g.matches')} AS avg_innings_total
FROM g LEFT JOIN vs ON g.venue = vs.venue_name LEFT JOIN vr ON g.venue = vr.venue_name
"""


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


# One row per check; the audit counts are the row counts of the audit queries above.
DATA_QUALITY_SUMMARY_SQL = f"""
SELECT "check", CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS "check", (SELECT count(*) FROM deliveries) AS value
  UNION ALL SELECT 'exact_repeat_rows',
    (SELECT count(*) FROM deliveries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries))
  UNION ALL SELECT 'corrected_deliveries',
    (SELECT count(*) FROM (SELECT match_id, innings, ball_seq FROM deliveries GROUP BY match_id, innings, ball_seq
                           HAVING count(DISTINCT received_at) > 1))
  UNION ALL SELECT 'late_rows',
    (SELECT count(*) FROM deliveries WHERE epoch_us(received_at) - epoch_us(ball_time) > CAST(3600 AS BIGINT) * 1000000)
  UNION ALL SELECT 'null_score_rows', (SELECT count(*) FROM deliveries WHERE final_or_needed_score IS NULL)
  UNION ALL SELECT 'null_extras_part_rows',
    (SELECT count(*) FROM deliveries WHERE wides IS NULL OR noballs IS NULL OR byes IS NULL OR legbyes IS NULL)
  UNION ALL SELECT 'super_over_rows', (SELECT count(*) FROM deliveries WHERE innings IN (3, 4))
  UNION ALL SELECT 'unmapped_venues', {_count_of(UNMAPPED_VENUES_SQL)}
  UNION ALL SELECT 'unmatched_batters', {_count_of(UNMATCHED_BATTERS_SQL)}
  UNION ALL SELECT 'duplicate_venue_names', {_count_of(DUPLICATE_VENUE_ENTRIES_SQL)}
  UNION ALL SELECT 'duplicate_batter_names', {_count_of(DUPLICATE_BATTER_ENTRIES_SQL)}
  UNION ALL SELECT 'shared_overs', {_count_of(SHARED_OVERS_SQL)}
  UNION ALL SELECT 'label_anomalies', {_count_of(LABEL_ANOMALIES_SQL)})
"""
