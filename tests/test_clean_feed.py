"""The de-duplicated feed and the ratings over it against SQL and plain Python."""

from __future__ import annotations

import os

import pytest

from lengthball import jobs
from lengthball.plans import clean_sql as C
from tests.conftest import assert_same_rows, data_dir, duck

Z = {"z_economy": 0.0100001, "z_wicket": 0.0100001, "total_impact_score": 0.0100001}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, scratch, tables):
    folder = data_dir(tables)
    want = duck(folder).execute(C.UPSERT_DELIVERIES_SQL).fetchdf().to_dict("records")
    got = jobs.upsert_deliveries(spark, folder, state=os.path.join(scratch, "state"))
    assert_same_rows(got, want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rank_clean_feed_matches_plain_python(spark, tables):
    folder = data_dir(tables)
    want = duck(folder).execute("SELECT * FROM latest_master_rows").fetchdf().to_dict("records")
    assert_same_rows(jobs.rank_clean_feed(spark, folder), want, double_tolerance=Z)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarantine_matches_sql(spark, scratch, tables):
    folder = data_dir(tables)
    want = duck(folder).execute(C.QUARANTINE_DELIVERIES_SQL).fetchdf().to_dict("records")
    got = jobs.quarantine_deliveries(spark, folder, tables=os.path.join(scratch, "tables"))
    assert_same_rows(got, want)
