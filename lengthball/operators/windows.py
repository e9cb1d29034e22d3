"""Window operators bounded by a partition key."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def running_sum_exclusive(value: Column, partition: list, order: str) -> Column:
    """Sum of ``value`` over rows of the partition whose ``order`` is strictly
    smaller; 0 for the first position.

    A RANGE frame is used so that rows tied on ``order`` are all excluded.
    """
    w = (Window.partitionBy(*partition).orderBy(order)
         .rangeBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.sum(value).over(w), F.lit(0))
