"""Shared fixtures: one local Spark session, the table folders and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from functools import lru_cache

import pytest
from pyspark.sql import SparkSession

from tests.by_hand import add_worked_out_tables

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    s = (SparkSession.builder.master("local[4]").appName("lengthball-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lengthball-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="lengthball-test-")


@lru_cache(maxsize=None)
def duck(folder: str):
    """A connection that reads the tables of ``folder`` and what was worked out from them; made once for all tests."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("deliveries", "batter_averages", "venue_details"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    add_worked_out_tables(con)
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, columns, places=6):
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in df), key=_key)


def assert_same_rows(spark_df, expected_rows, tolerance=1e-6, double_tolerance=None):
    """Multiset equality of a Spark result and oracle rows (dicts), column by name.

    ``double_tolerance`` maps column names to an allowed absolute difference.
    """
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    want = rows_of(expected_rows, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    tol = double_tolerance or {}
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol.get(c, tolerance), f"{c}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"
