"""Economy metrics: first-innings economy, chase over impact, phase impact.

All of them read the over-level facts of ``lengthball.plans.enrich`` rather
than the raw feed, except ``first_innings_economy``, whose distinct ball labels
need the delivery grain.  Distinct counts are taken by reducing to the grain
first (bowler-over, then bowler-match) instead of several DISTINCT aggregates,
which Spark would expand row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.cricket import conceded, phase
from lengthball.functions.exact import cents, exact_r2, whole_cents

PHASE_IMPACT_COLUMNS = ("bowler", "innings", "phase", "matches", "overs_bowled", "baseline",
                        "bowler_economy", "impact")


def first_innings_economy(deliveries: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> DataFrame:
    """Per match and bowler in innings 1: runs, distinct ball labels, overs,
    economy, innings run rate and the economy difference (positive is good)."""
    g = (deliveries.filter(F.col("innings") == 1)
         .groupBy(*by, "match_id", "match_no", "bowler")
         .agg(F.sum(conceded()).cast("bigint").alias("bowler_runs"),
              F.countDistinct("over").alias("balls_bowled"),
              F.max("final_or_needed_score").alias("_score")))
    rr = exact_r2(F.col("_score"), F.lit(rules.total_overs))
    economy = exact_r2(F.col("bowler_runs") * F.lit(rules.balls_per_over), F.col("balls_bowled"))
    return (g.withColumn("overs_bowled", exact_r2(F.col("balls_bowled"), F.lit(rules.balls_per_over)))
            .withColumn("bowler_economy", economy)
            .withColumn("innings_rr", rr)
            .withColumn("economy_diff", (F.col("innings_rr") - F.col("bowler_economy")).cast("decimal(9,2)"))
            .select(*by, "match_id", "match_no", "bowler", "bowler_runs", "balls_bowled",
                    "overs_bowled", "bowler_economy", "innings_rr", "economy_diff"))


def first_innings_leaderboard(first_innings: DataFrame, by: tuple = ()) -> DataFrame:
    """Per bowler: first-innings matches and the mean economy difference, each match weighing the same."""
    g = first_innings.groupBy(*by, "bowler").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(whole_cents(F.col("economy_diff"))).alias("_s"),
        F.count("economy_diff").alias("_n"))
    return g.select(*by, "bowler", "matches",
                    exact_r2(F.col("_s"), F.col("_n") * 100).alias("avg_economy_diff"))


def second_innings_economy(chase: DataFrame, by: tuple = ()) -> DataFrame:
    """Per bowler in chases: matches, distinct overs and mean over impact per over.

    ``chase`` holds one row per (match, over, bowler); a NULL impact adds
    nothing but its over still counts.
    """
    per_match = chase.groupBy(*by, "bowler", "match_id").agg(
        F.count(F.lit(1)).alias("_overs"),
        F.sum(whole_cents(F.col("over_impact"))).alias("_s"))
    g = per_match.groupBy(*by, "bowler").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("_overs").cast("bigint").alias("total_overs_bowled"),
        F.sum("_s").alias("_s"))
    return g.select(*by, "bowler", "matches", "total_overs_bowled",
                    exact_r2(F.col("_s"), F.col("total_overs_bowled") * 100).alias("avg_over_impact"))


def add_up(per_match: DataFrame, keys: list) -> DataFrame:
    """Sums of everything that matches add, per ``keys``."""
    return per_match.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in per_match.columns if c not in (*keys, "match_id")])


def first_innings_by_match(facts: DataFrame, rules: Rules, keys: list) -> DataFrame:
    """What each match adds to a bowler's first-innings phases."""
    f1 = facts.filter(F.col("innings") == 1).withColumn("phase", phase(F.col("over_num"), rules))
    per_over = f1.groupBy(*keys, "phase", "match_id", "over_num").agg(
        F.sum("conceded").alias("runs"), F.sum(whole_cents(F.col("rr_sum"))).alias("rate_sum"), F.sum("rr_count").alias("rate_count"))
    return per_over.groupBy(*keys, "phase", "match_id").agg(
        F.max(F.lit(1)).cast("bigint").alias("matches"), F.count(F.lit(1)).alias("overs"), F.sum("runs").alias("runs"),
        F.sum("rate_sum").alias("rate_sum"), F.sum("rate_count").alias("rate_count"))


def chase_by_match(chase_rows: DataFrame, rules: Rules, keys: list) -> DataFrame:
    """What each match adds to a bowler's phases in chases."""
    return (chase_rows.withColumn("phase", phase(F.col("over_num"), rules)).groupBy(*keys, "phase", "match_id").agg(
        F.max(F.lit(1)).cast("bigint").alias("matches"), F.count(F.lit(1)).alias("overs"), F.sum("bowler_runs_this_over").alias("runs"),
        F.sum(whole_cents(F.col("required_rr"))).alias("rate_sum"), F.count("required_rr").alias("rate_count"),
        F.sum(whole_cents(F.col("over_impact"))).alias("impact_sum"), F.count("over_impact").alias("impact_count")))


def phase_rows(first: DataFrame, chase: DataFrame, keys: list) -> DataFrame:
    """Impact per ``keys``, innings and phase from the added-up matches of both innings."""
    overs, runs, rates, n = F.col("overs"), F.col("runs"), F.col("rate_sum").cast("decimal(38,0)"), F.col("rate_count")
    # mean rate - runs per over, from unrounded terms over a common denominator.
    impacts = {1: exact_r2(rates * overs - runs * n * 100, n * overs * 100),
               2: exact_r2(F.col("impact_sum"), F.col("impact_count") * 100)}
    one, two = (rows.select(*keys, F.lit(innings).alias("innings"), "phase", "matches", overs.cast("bigint").alias("overs_bowled"),
                            exact_r2(rates, n * 100).alias("baseline"), exact_r2(runs, overs).alias("bowler_economy"),
                            impacts[innings].alias("impact")) for innings, rows in ((1, first), (2, chase)))
    return one.unionByName(two)


def phase_impact(facts: DataFrame, chase: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> DataFrame:
    """Per bowler, innings (1 and 2) and phase: matches, overs, baseline, economy and impact.

    Innings 1 is weighted by delivery rows; innings 2 by distinct bowler-overs,
    whose rate and impact were fixed at the start of each over.
    """
    keys = [*by, "bowler"]
    return phase_rows(add_up(first_innings_by_match(facts, rules, keys), [*keys, "phase"]),
                      add_up(chase_by_match(chase, rules, keys), [*keys, "phase"]), keys).select(*by, *PHASE_IMPACT_COLUMNS)


def _impact_within(facts: DataFrame, chase: DataFrame, rules: Rules, by: tuple, within: tuple) -> DataFrame:
    """``phase_impact`` with more keys that the facts carry; a match or over counts once for each of their values."""
    keys, over = [*by, "bowler", *within], [*by, "match_id", "over_num", "bowler"]
    seen = facts.filter(F.col("innings") == 2).select(*over, *within).distinct()
    return phase_rows(add_up(first_innings_by_match(facts, rules, keys), [*keys, "phase"]),
                      add_up(chase_by_match(seen.join(chase, over, "inner"), rules, keys), [*keys, "phase"]), keys)


def pitch_phase_impact(facts: DataFrame, chase: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> DataFrame:
    """``phase_impact`` with the venue's pitch surface as one more key (NULL is a group)."""
    cols = ("bowler", "innings", "pitch_surface_type", "phase", "matches", "overs_bowled", "baseline",
            "bowler_economy", "impact")
    return _impact_within(facts, chase, rules, by, ("pitch_surface_type",)).select(*by, *cols)


def surface_family(surface: Column) -> Column:
    """The kind of soil or grass that a surface's description names; NULL for no description."""
    words = F.regexp_extract_all(F.lower(surface), F.lit(r"\p{L}+"), F.lit(0))
    has = lambda word: F.array_contains(words, word)
    return (F.when(surface.isNull(), F.lit(None))
            .when(has("black") & has("red"), "Mixed").when(has("black"), "Black soil").when(has("red"), "Red soil")
            .when(has("clay"), "Clay-heavy loam").when(has("loam") | has("grassy"), "Grassy/loam").otherwise("Other"))


def surface_rollup(facts: DataFrame, chase: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``phase_impact`` at three levels in one pass: by exact surface, by surface family and over all surfaces.

    A thin sample on one surface can so be read beside its family and the whole.
    The over facts are repeated per level before anything is counted, so a match
    or an over counts once at each level even if its rows name several surfaces.
    """
    exact = F.col("pitch_surface_type")
    levels = [F.struct(F.lit(level).alias("level"), value.cast("string").alias("surface"))
              for level, value in (("surface", exact), ("family", surface_family(exact)), ("all", F.lit(None)))]
    tagged = facts.withColumn("_l", F.explode(F.array(*levels))).select("*", "_l.level", "_l.surface")
    return _impact_within(tagged, chase, rules, (), ("level", "surface")).select(
        "bowler", "innings", "phase", "level", "surface", "matches", "overs_bowled", "baseline", "bowler_economy", "impact")


def overs_by_match(facts: DataFrame, by: tuple = ()) -> DataFrame:
    """What each match adds to a bowler's matches and overs, all innings together."""
    per_over = facts.select(*by, "bowler", "match_id", "innings", "over_num").distinct()
    return per_over.groupBy(*by, "bowler", "match_id").agg(
        F.max(F.lit(1)).cast("bigint").alias("matches"), F.count(F.lit(1)).alias("overs_bowled"))


def bowler_totals(facts: DataFrame, by: tuple = ()) -> DataFrame:
    """Per bowler over every innings: distinct matches and distinct (match, innings, over)."""
    return add_up(overs_by_match(facts, by), [*by, "bowler"])


def overall_impact(phase_rows: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = (),
                   min_overs: int | None = None) -> DataFrame:
    """Overs-weighted impact: across phases per innings, rounded, then across innings, rounded.

    Keeps bowlers with at least ``min_overs`` overs (the rules' value by default).
    """
    limit = rules.min_overs if min_overs is None else min_overs
    inn = phase_rows.groupBy(*by, "bowler", "innings").agg(
        F.sum("overs_bowled").alias("_o"), F.sum("matches").alias("_m"),
        F.sum(cents(F.col("impact")) * F.col("overs_bowled")).alias("_w"))
    inn = inn.withColumn("_i", exact_r2(F.col("_w"), F.col("_o") * 100))
    g = inn.groupBy(*by, "bowler").agg(
        F.sum("_m").cast("bigint").alias("total_matches"),
        F.sum("_o").cast("bigint").alias("total_overs"),
        F.sum(cents(F.col("_i")) * F.col("_o")).alias("_w"))
    out = g.select(*by, "bowler", "total_matches", "total_overs",
                   exact_r2(F.col("_w"), F.col("total_overs") * 100).alias("weighted_overall_impact"))
    return out.filter(F.col("total_overs") >= limit) if limit is not None else out
