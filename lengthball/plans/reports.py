"""Leaderboards and lookup audits read off the rating tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.cricket import is_credited
from lengthball.operators.lookup import venue_surfaces


def best_overall(ranking: DataFrame) -> DataFrame:
    """Every ranked bowler by combined z-score, best first."""
    return (ranking.select("bowler", "total_matches", "total_overs", "total_wickets", "economy_impact",
                      "wicket_impact_per_over", F.col("combined_z_score").alias("total_impact_score"))
            .orderBy(F.col("total_impact_score").desc_nulls_last(), F.col("bowler").asc()))


def best_in_phase(phase_rows: DataFrame, phase: str) -> DataFrame:
    """All phase-impact rows of one phase, best impact first within each innings."""
    return (phase_rows.filter(F.col("phase") == F.lit(phase))
            .orderBy(F.col("innings").asc(), F.col("impact").desc_nulls_last(), F.col("bowler").asc()))


def busiest_bowler(deliveries: DataFrame) -> DataFrame:
    """One row: the bowler name with the most delivery rows, ties to the smallest name."""
    counts = deliveries.groupBy("bowler").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("bowler").asc()).limit(1).select("bowler")


def bowler_pitch_profile(pitch_rows: DataFrame, deliveries: DataFrame, bowler: str | None = None) -> DataFrame:
    """One bowler's rows of the pitch-phase table; by default the busiest bowler."""
    if bowler is None:
        rows = pitch_rows.join(busiest_bowler(deliveries), "bowler", "left_semi")
    else:
        rows = pitch_rows.filter(F.col("bowler") == F.lit(bowler))
    return rows.orderBy(F.col("innings").asc(), F.col("pitch_surface_type").asc_nulls_first(),
                        F.col("phase").asc_nulls_first())


def unmatched_batters(deliveries: DataFrame, batters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct credited-dismissal batters whose exact name no lookup row has."""
    names = (deliveries.filter(is_credited(rules=rules) & F.col("player_dismissed").isNotNull())
             .select("player_dismissed").distinct())
    listed = batters.select(F.col("Player").alias("player_dismissed")).distinct()
    return (names.join(listed, "player_dismissed", "left_anti")
            .orderBy("player_dismissed"))


def venue_pitch_mapping(deliveries: DataFrame, venues: DataFrame) -> DataFrame:
    """Every venue string of the feed with the surface it maps to (NULL if unlisted)."""
    seen = deliveries.select("venue").distinct()
    surfaces = venue_surfaces(venues).select("venue", "pitch_surface_type")
    return (seen.join(surfaces, "venue", "left")
            .select("venue", "pitch_surface_type")
            .orderBy(F.col("pitch_surface_type").asc_nulls_first(), F.col("venue").asc()))


def positive_both_innings(leaderboard: DataFrame, chase_economy: DataFrame, more_than_matches: int = 5) -> DataFrame:
    """Bowlers with more than ``more_than_matches`` matches in each innings and a
    positive impact in both, ranked by the sum."""
    a = leaderboard.filter((F.col("matches") > more_than_matches) & (F.col("avg_economy_diff") > 0))
    b = chase_economy.filter((F.col("matches") > more_than_matches) & (F.col("avg_over_impact") > 0))
    return (a.select("bowler", "avg_economy_diff").join(b.select("bowler", "avg_over_impact"), "bowler")
            .orderBy((F.col("avg_economy_diff") + F.col("avg_over_impact")).desc(), F.col("bowler").asc()))
