"""Keeping the latest received version of each keyed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: tuple, version: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are equal in every column, so any one is
    kept.  Filtering ``row_number() = 1`` lets Spark plan a partial group
    limit before the shuffle, so copies collapse map-side and a hot key sends
    at most one row per input split; after the shuffle one sort serves the
    final pick, with no struct-valued aggregation buffer.
    """
    w = Window.partitionBy(*key).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))
