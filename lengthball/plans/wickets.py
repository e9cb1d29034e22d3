"""Wicket value: each credited dismissal is worth the dismissed batter's average."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.cricket import is_credited, over_num, phase
from lengthball.functions.exact import cents, exact_r2
from lengthball.functions.names import fold_name
from lengthball.operators.lookup import left_lookup
from lengthball.plans.economy import add_up

WICKET_VALUE_COLUMNS = ("match_id", "match_no", "innings", "phase", "bowler", "player_dismissed",
                        "wicket_type", "wicket_value")

SPLITS = (("wickets_pp_1st", 1, "Powerplay"), ("wickets_mid_1st", 1, "Middle"),
          ("wickets_death_1st", 1, "Death"), ("wickets_pp_2nd", 2, "Powerplay"),
          ("wickets_mid_2nd", 2, "Middle"), ("wickets_death_2nd", 2, "Death"))


def credited_dismissals(deliveries: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> DataFrame:
    return (deliveries.filter(is_credited(rules=rules))
            .select(*by, "match_id", "match_no", "innings",
                    phase(over_num(), rules).alias("phase"), "bowler", "player_dismissed", "wicket_type"))


def wicket_values(deliveries: DataFrame, batters: DataFrame, rules: Rules = DEFAULT_RULES,
                  by: tuple = ()) -> DataFrame:
    """One row per credited dismissal and matching lookup row (names exact).

    A name listed k times gives k rows; no match, a NULL batter or a NULL
    average is worth the rules' unknown value; an average of 0 stays 0.
    """
    w = credited_dismissals(deliveries, rules, by)
    lookup = batters.select(F.col("Player").alias("player_dismissed"), F.col("Average"))
    j = left_lookup(w, lookup, "player_dismissed")
    value = F.coalesce(F.col("Average").cast("decimal(9,2)"),
                       F.lit(rules.unknown_wicket_value).cast("decimal(9,2)"))
    return j.withColumn("wicket_value", value).select(*by, *WICKET_VALUE_COLUMNS)


def wicket_values_folded(deliveries: DataFrame, batters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As ``wicket_values``, matching names equal after compatibility decomposition,
    removal of combining marks and case folding (spaces still count)."""
    w = credited_dismissals(deliveries, rules)
    # Each name is folded once, however many wickets it has.
    folded = w.select(F.col("player_dismissed").alias("_name")).where("_name IS NOT NULL").distinct().withColumn("_k", fold_name(F.col("_name")))
    w = w.join(folded, F.col("player_dismissed") == F.col("_name"), "left")
    lookup = batters.select(fold_name(F.col("Player")).alias("_k"), F.col("Average"))
    j = left_lookup(w, lookup, "_k")
    value = F.coalesce(F.col("Average").cast("decimal(9,2)"),
                       F.lit(rules.unknown_wicket_value).cast("decimal(9,2)"))
    return j.withColumn("wicket_value", value).select(*WICKET_VALUE_COLUMNS)


def wickets_by_match(wv: DataFrame, by: tuple = ()) -> DataFrame:
    """What each match adds to a bowler's credited wickets of named batters."""
    splits = [F.count_if((F.col("innings") == inn) & (F.col("phase") == ph)).alias(name)
              for name, inn, ph in SPLITS]
    return wv.filter(F.col("player_dismissed").isNotNull()).groupBy(*by, "bowler", "match_id").agg(
        F.max(F.lit(1)).cast("bigint").alias("matches"),
        F.count(F.lit(1)).alias("total_wickets"),
        F.count_if(F.col("innings") == 1).alias("wickets_1st_innings"),
        F.count_if(F.col("innings") == 2).alias("wickets_2nd_innings"),
        *splits,
        F.sum("wicket_value").cast("decimal(18,2)").alias("total_wicket_value"))


def wicket_table(sums: DataFrame, totals: DataFrame, by: tuple = ()) -> DataFrame:
    """The wicket summary from added-up matches."""
    value = cents(F.col("total_wicket_value"))
    j = sums.join(totals.select(*by, "bowler", "overs_bowled"), [*by, "bowler"], "inner")
    return j.select(
        *by, "bowler", "matches", "total_wickets", "wickets_1st_innings", "wickets_2nd_innings",
        *[name for name, _, _ in SPLITS], F.col("total_wicket_value").cast("decimal(18,2)").alias("total_wicket_value"),
        exact_r2(value, F.col("total_wickets") * 100).alias("avg_wicket_quality"), "overs_bowled",
        exact_r2(value, F.col("overs_bowled") * 100).alias("wicket_impact_per_over"))


def wicket_summary(wv: DataFrame, totals: DataFrame, by: tuple = ()) -> DataFrame:
    """Per bowler with a named credited dismissal: splits, value totals and value per over.

    ``totals`` is ``economy.bowler_totals``; its overs count every innings.
    """
    return wicket_table(add_up(wickets_by_match(wv, by), [*by, "bowler"]), totals, by)
