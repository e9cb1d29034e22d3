"""Independent DuckDB SQL for the per-match form log, the season trend, the
surface recommendations and the phase specialists in ``insights``."""

from __future__ import annotations

from lengthball.plans.expected_sql import (
    ENRICHED_CTE, FIRST_INNINGS_ECONOMY_BODY, PHASE_BODY, cents, phase_body, r2,
)

# Innings 1 rates a bowler's match by the first-innings economy difference;
# innings 2 by the mean over impact of the bowler's chase overs.
BOWLER_MATCH_LOG_SQL = f"""
WITH {ENRICHED_CTE}, {FIRST_INNINGS_ECONOMY_BODY},
lg AS (SELECT bowler, match_id, innings, count(DISTINCT over_num) AS overs
       FROM e WHERE innings IN (1, 2) GROUP BY bowler, match_id, innings),
se AS (SELECT match_id, min(season) AS season FROM deliveries GROUP BY match_id),
f1 AS (SELECT match_id, bowler, max(economy_diff) AS r FROM fie GROUP BY match_id, bowler),
ci AS (SELECT match_id, bowler, sum({cents('over_impact')}) AS s
       FROM (SELECT DISTINCT match_id, bowler, over_num, over_impact FROM e WHERE innings = 2)
       GROUP BY match_id, bowler)
SELECT lg.bowler, lg.match_id, CAST(lg.innings AS INTEGER) AS innings, se.season, lg.overs,
       CASE WHEN lg.innings = 1 THEN f1.r ELSE {r2('ci.s', '100 * lg.overs')} END AS rating
FROM lg
LEFT JOIN f1 ON f1.match_id = lg.match_id AND f1.bowler = lg.bowler
LEFT JOIN ci ON ci.match_id = lg.match_id AND ci.bowler = lg.bowler
LEFT JOIN se ON se.match_id = lg.match_id
"""

# Per bowler and season: overs-weighted impact over innings and phases, and its
# change from the bowler's latest earlier season with rows.
BOWLER_SEASON_TREND_SQL = f"""
WITH {ENRICHED_CTE}, {phase_body('pis', False, ('season',))},
inn AS (SELECT bowler, season, innings, sum(overs_bowled) AS o,
               {r2(f"sum({cents('impact')} * overs_bowled)", '100 * sum(overs_bowled)')} AS i
        FROM pis GROUP BY bowler, season, innings),
tr AS (SELECT bowler, season, CAST(sum(o) AS BIGINT) AS total_overs,
              {r2(f"sum({cents('i')} * o)", '100 * sum(o)')} AS weighted_impact
       FROM inn GROUP BY bowler, season),
pv AS (SELECT t.bowler, t.season, max(q.season) AS prev
       FROM tr t LEFT JOIN tr q ON q.bowler = t.bowler AND q.season < t.season
       GROUP BY t.bowler, t.season)
SELECT t.bowler, CAST(t.season AS INTEGER) AS season, t.total_overs, t.weighted_impact,
       CAST(pv.prev AS INTEGER) AS prev_season,
       CAST(t.weighted_impact - p.weighted_impact AS DECIMAL(9,2)) AS change
FROM tr t JOIN pv ON pv.bowler = t.bowler AND pv.season = t.season
LEFT JOIN tr p ON p.bowler = t.bowler AND p.season = pv.prev
"""

# Top five bowlers with at least ten overs per surface and innings; the rank
# counts the bowlers ahead by impact, then overs, then name.
SURFACE_BOWLER_RECOMMENDATIONS_SQL = f"""
WITH {ENRICHED_CTE}, {phase_body('ppi', True)},
g AS (SELECT pitch_surface_type, innings, bowler, sum(overs_bowled) AS overs,
             {r2(f"sum({cents('impact')} * overs_bowled)", '100 * sum(overs_bowled)')} AS impact
      FROM ppi WHERE pitch_surface_type IS NOT NULL GROUP BY pitch_surface_type, innings, bowler),
q AS (SELECT * FROM g WHERE overs >= 10 AND impact IS NOT NULL),
r AS (SELECT q.*, 1 + (SELECT count(*) FROM q x
                       WHERE x.pitch_surface_type = q.pitch_surface_type AND x.innings = q.innings
                         AND (x.impact > q.impact OR (x.impact = q.impact AND
                              (x.overs > q.overs OR (x.overs = q.overs AND x.bowler < q.bowler))))) AS rank
      FROM q)
SELECT pitch_surface_type, CAST(innings AS INTEGER) AS innings, CAST(rank AS INTEGER) AS rank, bowler,
       CAST(overs AS BIGINT) AS overs, impact
FROM r WHERE rank <= 5
"""

# Per bowler with five overs and an impact in every phase: the best phase
# (ties to the first phase name) against the overs-weighted rest.
PHASE_SPECIALISTS_SQL = f"""
WITH {ENRICHED_CTE}, {PHASE_BODY},
pp AS (SELECT bowler, phase, sum(overs_bowled) AS overs, sum({cents('impact')} * overs_bowled) AS w
       FROM pim WHERE phase IS NOT NULL GROUP BY bowler, phase),
pi AS (SELECT *, {r2('w', '100 * overs')} AS impact FROM pp),
q AS (SELECT bowler FROM pi GROUP BY bowler
      HAVING count(*) FILTER (WHERE overs >= 5 AND impact IS NOT NULL) = 3),
ranked AS (SELECT pi.*, row_number() OVER (PARTITION BY pi.bowler ORDER BY pi.impact DESC, pi.phase) AS rk
           FROM pi JOIN q ON pi.bowler = q.bowler),
tot AS (SELECT bowler, sum(overs) AS o, sum(w) AS w FROM pi GROUP BY bowler)
SELECT b.bowler, b.phase, CAST(b.overs AS BIGINT) AS phase_overs, b.impact AS phase_impact,
       CAST(t.o - b.overs AS BIGINT) AS other_overs,
       {r2('t.w - b.w', '100 * (t.o - b.overs)')} AS other_impact,
       CAST(b.impact - {r2('t.w - b.w', '100 * (t.o - b.overs)')} AS DECIMAL(9,2)) AS margin
FROM ranked b JOIN tot t ON b.bowler = t.bowler
WHERE b.rk = 1
"""
