"""Spells, pairs, dot-ball pressure, matchups and venue-adjusted impact
against independent DuckDB SQL over the same files."""

from __future__ import annotations

import pytest

from lengthball import jobs
from lengthball.plans import pressure_sql as P
from tests.conftest import assert_same_rows, data_dir, duck

# Columns rounded from doubles may differ by one in the last place at a half.
ROUNDED = {c: 0.0100001 for c in ("bowler_strike_rate", "shrunk_strike_rate", "shrunk_dismissals_per_100",
                                  "venue_baseline", "impact")}

CASES = [
    ("bowler_spells", P.BOWLER_SPELLS_SQL),
    ("bowling_pairs", P.BOWLING_PAIRS_SQL),
    ("dot_ball_pressure", P.DOT_BALL_PRESSURE_SQL),
    ("matchup_ratings", P.MATCHUP_RATINGS_SQL),
    ("venue_adjusted_impact", P.VENUE_ADJUSTED_IMPACT_SQL),
    ("chase_pressure_swing", P.CHASE_PRESSURE_SWING_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, sql):
    folder = data_dir(tables)
    want = duck(folder).execute(sql).fetchdf().to_dict("records")
    got = getattr(jobs, name)(spark, folder)
    assert sorted(want[0]) == sorted(got.columns)
    assert_same_rows(got, want, double_tolerance=ROUNDED)
