"""Standardisation to population z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, columns: dict, by: tuple = ()) -> DataFrame:
    """Add ``(x - mean) / population deviation`` for each ``{source: target}``.

    Without ``by`` the statistics are whole-table scalar subqueries, evaluated
    once and shipped to every task.  With ``by`` they are computed per group
    and joined on the group keys.  A zero deviation gives NULL.
    """
    if not by:
        # One scalar subquery holds every mean and deviation; Spark runs it once.
        fields = []
        for src in columns:
            x = F.col(src).cast("double")
            fields += [F.avg(x).alias(f"m_{src}"), F.stddev_pop(x).alias(f"s_{src}")]
        stats = df.select(F.struct(*fields)).scalar()
        out = df
        for src, dst in columns.items():
            x = F.col(src).cast("double")
            mean, dev = stats.getField(f"m_{src}"), stats.getField(f"s_{src}")
            out = out.withColumn(dst, F.when(dev != 0, (x - mean) / dev))
        return out
    aggs = []
    for src in columns:
        x = F.col(src).cast("double")
        aggs += [F.avg(x).alias(f"_mean_{src}"), F.stddev_pop(x).alias(f"_dev_{src}")]
    stats = df.groupBy(*by).agg(*aggs)
    joined = df.join(stats, list(by), "inner")
    for src, dst in columns.items():
        x = F.col(src).cast("double")
        dev = F.col(f"_dev_{src}")
        joined = joined.withColumn(dst, F.when(dev != 0, (x - F.col(f"_mean_{src}")) / dev))
    return joined.drop(*[c for c in joined.columns if c.startswith("_mean_") or c.startswith("_dev_")])
