"""Views read off the rating tables: season trends, surface recommendations,
per-match form, archetype clusters and approximate distributions.

Each function takes rating tables (``Ratings`` attributes) rather than the
raw feed, so it shares the over-level reduction with the rest of the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.exact import cents, exact_r2
from lengthball.plans import economy


def bowler_season_trend(phase_by_season: DataFrame) -> DataFrame:
    """Per bowler and season: overs-weighted impact and its change since the
    bowler's previous season with data (gaps are skipped, not filled)."""
    per_season = economy.overall_impact(phase_by_season, by=("season",), min_overs=0)
    # One window partition per bowler holds one row per season, so it stays small.
    w = Window.partitionBy("bowler").orderBy("season")
    return (per_season
            .withColumn("prev_season", F.lag("season").over(w))
            .withColumn("_prev", F.lag("weighted_overall_impact").over(w))
            .select("bowler", "season", "total_overs",
                    F.col("weighted_overall_impact").alias("weighted_impact"), "prev_season",
                    (F.col("weighted_overall_impact") - F.col("_prev")).cast("decimal(9,2)").alias("change")))


def surface_bowler_recommendations(pitch_rows: DataFrame, k: int = 5, min_overs: int = 10) -> DataFrame:
    """Top ``k`` bowlers per (surface, innings) by overs-weighted impact.

    The rank filter sits directly on a row_number window, which Spark turns
    into a per-partition top-k before the shuffle (window group limit).
    """
    g = (pitch_rows.filter(F.col("pitch_surface_type").isNotNull())
         .groupBy("pitch_surface_type", "innings", "bowler")
         .agg(F.sum("overs_bowled").cast("bigint").alias("overs"),
              F.sum(cents(F.col("impact")) * F.col("overs_bowled")).alias("_w")))
    g = (g.withColumn("impact", exact_r2(F.col("_w"), F.col("overs") * 100))
         .filter((F.col("overs") >= min_overs) & F.col("impact").isNotNull()))
    w = Window.partitionBy("pitch_surface_type", "innings").orderBy(
        F.col("impact").desc(), F.col("overs").desc(), F.col("bowler").asc())
    return (g.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("pitch_surface_type", "innings", F.col("rank").cast("int"), "bowler", "overs", "impact"))


def phase_specialists(phase_rows: DataFrame, min_overs: int = 5) -> DataFrame:
    """Bowlers whose impact in one phase most exceeds their other phases.

    Per bowler and phase, both innings together: overs and the overs-weighted
    impact (NULL impacts add nothing but their overs count).  A bowler
    qualifies with at least ``min_overs`` overs and a non-NULL impact in every
    phase.  The specialist phase is the best impact (ties to the phase name
    first in order); ``other_impact`` weighs the remaining phases by their
    overs, and ``margin`` is the difference.  Every group holds three rows per
    bowler, so the aggregations are partial and never collect a list.
    """
    per_phase = phase_rows.groupBy("bowler", "phase").agg(
        F.sum("overs_bowled").alias("overs"),
        F.sum(cents(F.col("impact")) * F.col("overs_bowled")).alias("w"))
    per_phase = per_phase.withColumn("impact", exact_r2(F.col("w"), F.col("overs") * 100))
    qualified = (F.col("overs") >= min_overs) & F.col("impact").isNotNull()
    best = F.struct(F.col("phase"), F.col("overs"), F.col("w"), F.col("impact"))
    g = per_phase.filter(F.col("phase").isNotNull()).groupBy("bowler").agg(
        F.count_if(qualified).alias("_q"),
        F.min_by(best, F.struct(-F.col("impact"), F.col("phase"))).alias("_b"),
        F.sum("overs").alias("_o"), F.sum("w").alias("_w"))
    other_overs = F.col("_o") - F.col("_b.overs")
    other = exact_r2(F.col("_w") - F.col("_b.w"), other_overs * 100)
    return (g.filter(F.col("_q") == 3)
            .select("bowler", F.col("_b.phase").alias("phase"), F.col("_b.overs").cast("bigint").alias("phase_overs"),
                    F.col("_b.impact").alias("phase_impact"), other_overs.cast("bigint").alias("other_overs"),
                    other.alias("other_impact"),
                    (F.col("_b.impact") - other).cast("decimal(9,2)").alias("margin")))


def bowler_match_log(facts: DataFrame, first_innings: DataFrame, chase: DataFrame,
                     seasons: DataFrame) -> DataFrame:
    """Per bowler, match and innings (1 and 2): overs bowled and the match rating.

    Innings 1 uses the first-innings economy difference; innings 2 the mean
    over impact of the bowler's chase overs.  ``seasons`` maps match_id to season.
    """
    overs = (facts.filter(F.col("innings").isin(1, 2))
             .select("bowler", "match_id", "innings", "over_num").distinct()
             .groupBy("bowler", "match_id", "innings").agg(F.count(F.lit(1)).alias("overs")))
    one = first_innings.groupBy("match_id", "bowler").agg(F.max("economy_diff").alias("_r1"))
    two = chase.groupBy("match_id", "bowler").agg(F.sum(cents(F.col("over_impact"))).alias("_s2"))
    j = (overs.join(one, ["match_id", "bowler"], "left")
         .join(two, ["match_id", "bowler"], "left")
         .join(seasons, "match_id", "left"))
    rating = F.when(F.col("innings") == 1, F.col("_r1")).otherwise(exact_r2(F.col("_s2"), F.col("overs") * 100))
    return j.select("bowler", "match_id", F.col("innings").cast("int"), "season", "overs",
                    rating.cast("decimal(9,2)").alias("rating"))


def form_index(match_log: DataFrame, starts: DataFrame, decay: float = 0.8) -> DataFrame:
    """Per bowler and match, the decaying mean of the bowler's ratings in earlier matches.

    A match's rating is the mean of its innings' ratings, weighted by overs.  The
    latest rated match weighs 1 and each one before it ``decay`` times the next;
    matches without a rating are passed over.  ``starts`` maps match_id to
    match_start.
    """
    rated = F.when(F.col("rating").isNotNull(), F.col("overs"))
    per_match = match_log.groupBy("bowler", "match_id").agg(
        exact_r2(F.sum(cents(F.col("rating")) * F.col("overs")), F.sum(rated) * 100).alias("rating")).join(starts, "match_id")
    order = Window.partitionBy("bowler").orderBy("match_start", "match_id")
    # Matches further back weigh less than a double can show beside the latest; without decay all count alike.
    first = -math.ceil(math.log(2.0 ** -60) / math.log(decay)) if decay < 1 else Window.unboundedPreceding
    recent = F.collect_list(F.col("rating").cast("double")).over(order.rowsBetween(first, 0))
    mean = F.aggregate(recent, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight")),
                       lambda a, x: F.struct((a["sum"] * decay + x).alias("sum"), (a["weight"] * decay + 1).alias("weight")),
                       lambda a: a["sum"] / a["weight"])
    after = per_match.filter(F.col("rating").isNotNull()).withColumn("_form", mean)
    rows = after.unionByName(per_match.filter(F.col("rating").isNull()), allowMissingColumns=True)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("bowler", "match_id", "match_start", "rating",
                       F.count("rating").over(earlier).alias("earlier_matches"),
                       F.round(F.last("_form", ignorenulls=True).over(earlier), 2).cast("decimal(9,2)").alias("form"))


def wicket_value_above_expected(phase_rows: DataFrame, wicket_values: DataFrame) -> DataFrame:
    """Per bowler: wicket value beyond what the league takes per over in the same innings and phases."""
    cell = ["innings", "phase"]
    overs = phase_rows.filter(F.col("phase").isNotNull()).select("bowler", *cell, "overs_bowled")
    taken = (wicket_values.filter(F.col("player_dismissed").isNotNull())
             .groupBy("bowler", *cell).agg(F.sum("wicket_value").alias("_value")))
    rows = overs.join(taken, ["bowler", *cell], "left").withColumn("_value", F.coalesce("_value", F.lit(0)))
    league = rows.groupBy(*cell).agg((F.sum("_value").cast("double") / F.sum("overs_bowled")).alias("_rate"))
    g = rows.join(league, cell).groupBy("bowler").agg(
        F.sum("overs_bowled").alias("overs"), F.sum("_value").cast("decimal(18,2)").alias("wicket_value"),
        F.sum(F.col("overs_bowled") * F.col("_rate")).alias("_expected"))
    surplus = F.col("wicket_value").cast("double") - F.col("_expected")
    return g.select("bowler", "overs", "wicket_value",
                    F.round("_expected", 2).cast("decimal(18,2)").alias("expected_value"),
                    F.round(surplus, 2).cast("decimal(18,2)").alias("surplus"),
                    F.round(surplus / F.col("overs"), 2).cast("decimal(9,2)").alias("surplus_per_over"))


def match_seasons(deliveries: DataFrame) -> DataFrame:
    """match_id with its smallest season value."""
    return deliveries.groupBy("match_id").agg(F.min("season").alias("season"))


def _nearest(x: Column, y: Column, centres: list) -> Column:
    """Index of the nearest centre; ties go to the smaller index."""
    pairs = [F.struct(((x - F.lit(cx)) ** 2 + (y - F.lit(cy)) ** 2).alias("d"), F.lit(i).alias("i"))
             for i, (cx, cy) in enumerate(centres)]
    return F.array_min(F.array(*pairs)).getField("i")


# Starting centres of the four archetypes, as (z_economy, z_wicket).
ARCHETYPE_CENTRES = ((-1.0, -1.0), (-1.0, 1.0), (1.0, -1.0), (1.0, 1.0))


def archetype_clusters(ranking: DataFrame, centres=ARCHETYPE_CENTRES, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means on (z_economy, z_wicket) of ranked bowlers.

    Each round is one aggregation over the points: it assigns every point to
    the nearest current centre, returns the members' means per cluster and
    counts points whose assignment differs from the previous round.  Only the
    k centres reach the driver.  A centre without points stays put.
    """
    pts = ranking.filter(F.col("z_economy").isNotNull() & F.col("z_wicket").isNotNull()) \
        .select("bowler", F.col("z_economy").alias("x"), F.col("z_wicket").alias("y"))
    current = [tuple(map(float, c)) for c in centres]
    previous = None
    for _ in range(max_rounds):
        cluster = _nearest(F.col("x"), F.col("y"), current)
        changed = (cluster != _nearest(F.col("x"), F.col("y"), previous)) if previous else F.lit(True)
        rows = (pts.groupBy(cluster.alias("c"))
                .agg(F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count_if(changed).alias("moved"))
                .collect())
        moved = sum(r["moved"] for r in rows)
        means = {r["c"]: (r["mx"], r["my"]) for r in rows}
        if previous is not None and moved == 0:
            current = [means.get(i, c) for i, c in enumerate(current)]
            break
        previous, current = current, [means.get(i, c) for i, c in enumerate(current)]
    cluster = _nearest(F.col("x"), F.col("y"), current)
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in current]), cluster + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in current]), cluster + 1)
    return pts.select(
        "bowler", cluster.cast("int").alias("cluster"), cx.alias("centre_economy"), cy.alias("centre_wicket"),
        F.sqrt((F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2).alias("distance"))


def economy_quantiles(phase_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of bowler economy per innings and phase."""
    rows = phase_rows.filter(F.col("phase").isNotNull() & F.col("bowler_economy").isNotNull())
    qs = F.percentile_approx("bowler_economy", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    g = rows.groupBy("innings", "phase").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return g.select("innings", "phase", "n",
                    *[F.col("_q")[i].cast("decimal(9,2)").alias(name)
                      for i, name in enumerate(("p10", "p25", "p50", "p75", "p90"))])


def distinct_victims(deliveries: DataFrame, rules: Rules = DEFAULT_RULES, rsd: float = 0.02) -> DataFrame:
    """Per bowler: credited wickets and a HyperLogLog++ estimate of distinct batters dismissed."""
    w = deliveries.filter(F.col("wicket_type").isin(*rules.credited_kinds) & F.col("player_dismissed").isNotNull())
    g = w.groupBy("bowler").agg(F.count(F.lit(1)).alias("wickets"),
                                F.approx_count_distinct("player_dismissed", rsd).alias("_v"))
    return g.select("bowler", "wickets", F.least(F.col("_v"), F.col("wickets")).cast("bigint").alias("victims"))


def wicket_value_quantiles(wicket_values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of wicket value per innings and phase (NULL phase is a group)."""
    qs = F.percentile_approx("wicket_value", [0.25, 0.5, 0.75], accuracy)
    g = wicket_values.groupBy("innings", "phase").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return g.select("innings", "phase", "n",
                    *[F.col("_q")[i].cast("decimal(9,2)").alias(name) for i, name in enumerate(("q25", "q50", "q75"))])
