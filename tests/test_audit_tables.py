"""Audit and report tables against independent DuckDB SQL over the same files."""

from __future__ import annotations

import pytest

from lengthball import jobs
from lengthball.plans import audits_sql as A
from lengthball.plans import insights_sql as I
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("match_scorecard", A.MATCH_SCORECARD_SQL),
    ("bowling_figures", A.BOWLING_FIGURES_SQL),
    ("bowler_batter_matchups", A.BOWLER_BATTER_MATCHUPS_SQL),
    ("unmapped_venues", A.UNMAPPED_VENUES_SQL),
    ("duplicate_batter_entries", A.DUPLICATE_BATTER_ENTRIES_SQL),
    ("late_deliveries", A.LATE_DELIVERIES_SQL),
    ("delivery_corrections", A.DELIVERY_CORRECTIONS_SQL),
    ("batter_dismissal_profile", A.BATTER_DISMISSAL_PROFILE_SQL),
    ("duplicate_venue_entries", A.DUPLICATE_VENUE_ENTRIES_SQL),
    ("wicket_type_spellings", A.WICKET_TYPE_SPELLINGS_SQL),
    ("derived_batter_averages", A.DERIVED_BATTER_AVERAGES_SQL),
    ("target_consistency_audit", A.TARGET_CONSISTENCY_AUDIT_SQL),
    ("label_anomalies", A.LABEL_ANOMALIES_SQL),
    ("required_rate_extremes", A.REQUIRED_RATE_EXTREMES_SQL),
    ("team_bowling_impact", A.TEAM_BOWLING_IMPACT_SQL),
    ("surface_phase_economy", A.SURFACE_PHASE_ECONOMY_SQL),
    ("shared_overs", A.SHARED_OVERS_SQL),
    ("exact_duplicate_deliveries", A.EXACT_DUPLICATE_DELIVERIES_SQL),
    ("venue_scoring_baselines", A.VENUE_SCORING_BASELINES_SQL),
    ("bowler_match_log", I.BOWLER_MATCH_LOG_SQL),
    ("bowler_season_trend", I.BOWLER_SEASON_TREND_SQL),
    ("surface_bowler_recommendations", I.SURFACE_BOWLER_RECOMMENDATIONS_SQL),
    ("phase_specialists", I.PHASE_SPECIALISTS_SQL),
    ("data_quality_summary", A.DATA_QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, tables, name, sql):
    folder = data_dir(tables)
    want = duck(folder).execute(sql).fetchdf().to_dict("records")
    got = getattr(jobs, name)(spark, folder)
    assert_same_rows(got, want)
