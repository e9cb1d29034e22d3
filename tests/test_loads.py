"""Loaders publish their input unchanged: an exact round trip, and a rerun leaves one copy."""

from __future__ import annotations

import os

import pytest

from lengthball import jobs
from lengthball.sources import loads_sql as L
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("load_deliveries", L.LOAD_DELIVERIES_SQL),
    ("load_batter_averages", L.LOAD_BATTER_AVERAGES_SQL),
    ("load_venue_details", L.LOAD_VENUE_DETAILS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_round_trip(spark, scratch, name, sql):
    folder = data_dir("odd")
    want = duck(folder).execute(sql).fetchdf()
    tables = os.path.join(scratch, "tables")
    getattr(jobs, name)(spark, folder, tables=tables)
    got = getattr(jobs, name)(spark, folder, tables=tables)
    assert got.columns == list(want.columns)
    assert_same_rows(got, want.to_dict("records"))


@pytest.mark.parametrize("name,table", [("load_deliveries", "deliveries"),
                                        ("load_batter_averages", "batter_averages"),
                                        ("load_venue_details", "venue_details")])
def test_csv_load_equals_parquet_load(spark, scratch, name, table):
    """The odd tables written as CSV (quoted commas in venue names, blank for
    NULL, microsecond timestamps, names with surrounding spaces kept) load to
    the same rows as the Parquet files."""
    folder = data_dir("odd")
    csv_folder = os.path.join(scratch, "csv")
    (spark.read.parquet(f"{folder}/{table}.parquet").write
     .option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{csv_folder}/{table}.csv"))
    from_parquet = getattr(jobs, name)(spark, folder, tables=os.path.join(scratch, "from_parquet"))
    from_csv = getattr(jobs, name)(spark, csv_folder, tables=os.path.join(scratch, "from_csv"), fmt="csv")
    assert from_csv.schema == from_parquet.schema
    assert from_csv.count() == from_parquet.count()
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0
