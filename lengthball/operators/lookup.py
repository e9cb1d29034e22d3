"""Joins against lookup tables.

No join here carries a broadcast hint.  Adaptive execution knows the lookup's size
in bytes once it is read: it ships a small one whole to every task, and shuffles a
large one, splitting partitions where one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def left_lookup(df: DataFrame, lookup: DataFrame, on) -> DataFrame:
    """Left join keeping every row of ``df``."""
    return df.join(lookup, on, "left")


def venue_surfaces(venues: DataFrame) -> DataFrame:
    """One row per venue name: the smallest non-NULL surface and the typical score
    range of the row that supplies it.

    A venue listed twice therefore maps to one surface, so joining the result
    never adds delivery rows.
    """
    chosen = F.min(F.when(F.col("pitch_surface_type").isNotNull(),
                          F.struct("pitch_surface_type", "typical_score_range")))
    return (venues.groupBy("venue_name")
            .agg(chosen.alias("_c"))
            .select(F.col("venue_name").alias("venue"),
                    F.col("_c.pitch_surface_type").alias("pitch_surface_type"),
                    F.col("_c.typical_score_range").alias("typical_score_range")))


def with_surface(deliveries: DataFrame, venues: DataFrame, keep_score_range: bool = False) -> DataFrame:
    """Tag each delivery with its venue's surface; unlisted venues get NULL."""
    table = venue_surfaces(venues)
    if not keep_score_range:
        table = table.drop("typical_score_range")
    return left_lookup(deliveries, table, "venue")
