"""Batting collapses: several wickets within a few deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthball.plans.innings_course import is_wicket


def collapses(clean: DataFrame, wickets: int = 3, within: int = 12) -> DataFrame:
    """One alert for each time that a side loses ``wickets`` wickets within ``within`` deliveries.

    ``clean`` holds each delivery once.  A wicket that completes such a run raises
    the alert, unless the wicket just before it completed one too: a longer
    collapse is one alert.  ``first_ball_seq`` is the run's first wicket, and
    ``wickets_lost`` counts the innings' wickets up to the alert.
    """
    order = Window.partitionBy("match_id", "innings").orderBy("ball_seq")  # the wickets of one innings
    first = F.lag("ball_seq", wickets - 1).over(order)
    fell = (clean.where(is_wicket()).withColumn("first_ball_seq", first)
            .withColumn("wickets_lost", F.row_number().over(order).cast("long"))
            .withColumn("_critical", F.coalesce(F.col("ball_seq") - F.col("first_ball_seq") < within, F.lit(False))))
    alert = F.col("_critical") & ~F.lag("_critical", 1, False).over(order)
    return (fell.withColumn("_alert", alert).where("_alert")
            .select("match_id", "innings", "ball_seq", "ball_time", "batting_team", "first_ball_seq", "wickets_lost"))
