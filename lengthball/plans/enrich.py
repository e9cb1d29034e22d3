"""Match state for every delivery, and the over-level reduction the metrics share.

The feed is reduced once to one row per (match, innings, over, bowler,
surface).  Chase state (runs needed, required rate) is computed on one row per
chase over, and bowler state on one row per bowler-over; the enriched
deliveries are those small tables joined back to the feed.  Every window is
bounded by one innings, and aggregation collapses repeated rows map-side, so a
hot match or a flood of copies does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.cricket import (
    conceded, is_credited, normalize_wicket_type, over_num, team_runs,
)
from lengthball.functions.exact import cap_above, from_hundredths, hundredths
from lengthball.operators.lookup import with_surface
from lengthball.operators.windows import running_sum_exclusive

OVER_KEYS = ("match_id", "match_no", "innings", "over_num", "bowler", "pitch_surface_type")

ENRICHED_COLUMNS = (
    "match_id", "match_no", "season", "venue", "innings", "ball_seq", "over", "batting_team",
    "bowling_team", "striker", "non_striker", "bowler", "runs_of_bat", "extras", "wides", "noballs",
    "byes", "legbyes", "wicket_type", "player_dismissed", "final_or_needed_score", "ball_time",
    "received_at", "total_overs", "innings_rr", "runs_needed_before_over", "required_rr",
    "bowler_runs_this_over", "over_impact", "pitch_surface_type",
)


def innings_rr(rules: Rules = DEFAULT_RULES):
    """r2(final_or_needed_score / total_overs) in hundredths; the divisor is fixed, even for shortened matches."""
    return hundredths(F.col("final_or_needed_score"), F.lit(rules.total_overs))


def over_facts(d: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> DataFrame:
    """One row per ``by`` + OVER_KEYS with the additive facts every metric needs.

    ``d`` must carry ``pitch_surface_type``.  Sums skip NULL and are NULL when
    no row contributes; ``rr_sum``/``rr_count`` keep the delivery-weighted mean
    of the innings run rate exact.
    """
    rr = innings_rr(rules)
    keys = [*by, "match_id", "match_no", "innings", over_num().alias("over_num"), "bowler",
            "pitch_surface_type"]
    return d.groupBy(*keys).agg(
        F.sum(team_runs()).cast("bigint").alias("team_runs"),
        F.sum(conceded()).cast("bigint").alias("conceded"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("final_or_needed_score").alias("max_target"),
        from_hundredths(F.sum(rr), "decimal(18,2)").alias("rr_sum"),
        F.count(rr).alias("rr_count"),
        F.count_if(is_credited(rules=rules)).alias("credited_wickets"),
    )


def over_summary(deliveries: DataFrame, venues: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The published over-level table: ``over_facts`` plus distinct ball labels."""
    d = with_surface(deliveries, venues)
    rr = innings_rr(rules)
    keys = ["match_id", "match_no", "innings", over_num().alias("over_num"), "bowler", "pitch_surface_type"]
    return d.groupBy(*keys).agg(
        F.sum(team_runs()).cast("bigint").alias("team_runs"),
        F.sum(conceded()).cast("bigint").alias("conceded"),
        F.countDistinct("over").alias("ball_labels"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("final_or_needed_score").alias("max_target"),
        from_hundredths(F.sum(rr), "decimal(18,2)").alias("rr_sum"),
        F.count(rr).alias("rr_count"),
        F.count_if(is_credited(rules=rules)).alias("credited_wickets"),
    )


def chase_state(facts: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> DataFrame:
    """One row per chase over: runs needed at its start and the required rate.

    Runs needed is the over's largest target minus the team runs of all
    strictly earlier overs of the chase; the rate is capped above with no floor
    and is NULL once no overs remain.
    """
    per_over = (facts.filter(F.col("innings") == 2)
                .groupBy(*by, "match_id", "over_num")
                .agg(F.sum("team_runs").alias("over_runs"), F.max("max_target").alias("target")))
    before = running_sum_exclusive(F.col("over_runs"), [*by, "match_id"], "over_num")
    needed = (F.col("target") - before).cast("bigint")
    left = F.lit(rules.total_overs) - F.col("over_num")
    rate = F.when(F.col("over_num") < rules.total_overs,
                  cap_above(from_hundredths(hundredths(needed, left), "decimal(18,2)"), rules.rate_cap))
    return (per_over.withColumn("runs_needed_before_over", needed)
            .withColumn("required_rr", rate.cast("decimal(9,2)"))
            .select(*by, "match_id", "over_num", "runs_needed_before_over", "required_rr"))


def bowler_chase(facts: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = (), unplaced: bool = False) -> DataFrame:
    """One row per (match, chase over, bowler) with the over's state and the
    bowler's runs in it; two bowlers sharing an over each get the whole rate.

    Rows without a match or an over number are left out, unless ``unplaced`` keeps them.
    """
    runs = (facts.filter(F.col("innings") == 2)
            .groupBy(*by, "match_id", "over_num", "bowler")
            .agg(F.sum("conceded").cast("bigint").alias("bowler_runs_this_over")))
    state = chase_state(facts, rules, by)
    impact = (F.col("required_rr") - F.col("bowler_runs_this_over")).cast("decimal(9,2)")
    over = [*by, "match_id", "over_num"]
    if unplaced:
        state = state.withColumnsRenamed({k: f"_k_{k}" for k in over})
    return (runs.join(state, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in over] if unplaced else over, "inner")
            .withColumn("over_impact", impact)
            .select(*by, "match_id", "over_num", "bowler", "runs_needed_before_over",
                    "required_rr", "bowler_runs_this_over", "over_impact"))


def _state_from_deliveries(chase: DataFrame, keys: tuple, rules: Rules) -> DataFrame:
    """The match state per ``keys`` from the deliveries of chases."""
    per_bowler_over = chase.groupBy(*keys).agg(
        F.sum(team_runs()).alias("_team_runs"), F.sum(conceded()).alias("_conceded"), F.max("final_or_needed_score").alias("_target"))
    over_w = Window.partitionBy("match_id", "_over_num")
    earlier_w = Window.partitionBy("match_id").orderBy("_over_num").rangeBetween(Window.unboundedPreceding, -1)
    needed = (F.max("_target").over(over_w)
              - F.coalesce(F.sum("_team_runs").over(earlier_w), F.lit(0))).cast("bigint")
    left = F.lit(rules.total_overs) - F.col("_over_num")
    rate = F.when(F.col("_over_num") < rules.total_overs,
                  cap_above(from_hundredths(hundredths(F.col("runs_needed_before_over"), left), "decimal(18,2)"), rules.rate_cap))
    return (per_bowler_over
            .select(*keys, needed.alias("runs_needed_before_over"), F.col("_conceded").cast("bigint").alias("bowler_runs_this_over"))
            .withColumn("required_rr", rate.cast("decimal(9,2)"))
            .withColumn("over_impact", (F.col("required_rr") - F.col("bowler_runs_this_over")).cast("decimal(9,2)")))


def enrich_deliveries(deliveries: DataFrame, venues: DataFrame, rules: Rules = DEFAULT_RULES, chase_overs: DataFrame | None = None) -> DataFrame:
    """Every delivery with match state added; the row count is kept.

    Chase columns are NULL outside innings 2.  'hit wicket' is normalised and
    the venue's surface attached (NULL for an unlisted venue).

    The match state is computed on the chases reduced to one row per match,
    over and bowler (an aggregation, so repeated rows collapse
    map-side before any shuffle); the windows run over that small table, and
    one left join on its unique key carries the state back to every delivery of a chase.
    A match, over or group of copies holding a large share of the feed
    therefore never lands whole in one window task, and the join's hot keys
    are split by adaptive skew handling.

    ``chase_overs`` is the ``bowler_chase`` of the same deliveries, with its unplaced
    rows, where that is stored already; the match state is then looked up in it.
    """
    d = with_surface(deliveries, venues).withColumn("_over_num", over_num())
    in_chase = F.col("innings").eqNullSafe(F.lit(2))
    chase, others = d.where(in_chase), d.where(~in_chase)
    keys = ("match_id", "_over_num", "bowler")
    state = _state_from_deliveries(chase, keys, rules) if chase_overs is None else chase_overs.withColumnRenamed("over_num", "_over_num")
    # There are few overs per match, so the join looks them up in memory and leaves the deliveries unsorted.
    state = state.withColumnsRenamed({k: f"_k_{k}" for k in keys}).hint("shuffle_hash")
    on = [chase[k].eqNullSafe(state[f"_k_{k}"]) for k in keys]
    # Only chases need match state; all other deliveries go past the join.
    j = chase.join(state, on, "left").drop(*[f"_k_{k}" for k in keys]).unionByName(others, allowMissingColumns=True)
    return (j
            .withColumn("total_overs", F.lit(rules.total_overs).cast("int"))
            .withColumn("innings_rr", from_hundredths(innings_rr(rules)))
            .withColumn("wicket_type", normalize_wicket_type(rules=rules))
            .select(*ENRICHED_COLUMNS))


def chase_over_impact(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per chase over and bowler: runs needed, required rate, runs conceded and over impact."""
    facts = over_facts(deliveries.withColumn("pitch_surface_type", F.lit(None).cast("string")), rules)
    return bowler_chase(facts, rules).select(
        "match_id", "bowler", "over_num", "runs_needed_before_over", "required_rr",
        "bowler_runs_this_over", "over_impact")
