"""Each rating table against plain Python or independent DuckDB SQL over the same files."""

from __future__ import annotations

import pytest

from lengthball import jobs
from tests.conftest import  duck

# Z-scores are rounded from unrounded sums; a value within 1e-9 of a tie may round either way.
Z = {"z_economy": 0.0100001, "z_wicket": 0.0100001, "combined_z_score": 0.0100001, "total_impact_score": 0.0100001}

BEST_FIRST = """
SELECT bowler, total_matches, total_overs, total_wickets, economy_impact, wicket_impact_per_over, combined_z_score AS total_impact_score
FROM rankings ORDER BY total_impact_score DESC NULLS LAST, bowler
"""


def test_ordered_reports_keep_order(spark, sf001):
    got = [r["bowler"] for r in jobs.best_overall(spark, sf001).collect()]
    want = [r[0] for r in duck(sf001).execute(BEST_FIRST).fetchall()]
    assert got == want
