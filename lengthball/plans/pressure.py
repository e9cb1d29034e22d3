"""Spells, tandem pairs, dot-ball pressure, shrunk head-to-head ratings,
venue-adjusted impact and the chase pressure swing.

All of them read the feed reduced to the latest received version of each
delivery, so repeats and corrections neither split a streak nor double it.
Ordered logic runs in windows keyed by (match, innings, bowler): such a group
holds one bowler's balls of one innings, a few dozen rows whatever the feed's
size, and the rows are reduced per over before the spell window sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.cricket import conceded, is_credited, is_legal_ball, over_num, phase, team_runs
from lengthball.functions.exact import cents, exact_r2
from lengthball.operators.dedupe import latest_version
from lengthball.plans.clean import DELIVERY_KEY
from lengthball.plans.enrich import chase_state, over_facts
from lengthball.sources.tables import materialize

INNINGS_BOWLER = ("match_id", "innings", "bowler")

# Overs of one bowler at most this many over numbers apart belong to one spell:
# a bowler on a spell bowls every other over, from the same end.
SPELL_GAP = 2


def latest(deliveries: DataFrame, *columns: str) -> DataFrame:
    """The latest version of each delivery, carrying only ``columns``.

    Pruning before the de-duplication keeps the scan and the shuffle to the
    columns a report reads, instead of every column of the feed.
    """
    keep = [*DELIVERY_KEY, "received_at", *[c for c in columns if c not in DELIVERY_KEY]]
    return latest_version(deliveries.select(*keep), DELIVERY_KEY)


def is_dot() -> F.Column:
    """A delivery that adds nothing to the total, as bowling figures count dots."""
    return (F.col("runs_of_bat") == 0) & (F.col("extras") == 0)


def bowler_spells(deliveries: DataFrame, rules: Rules = DEFAULT_RULES, gap: int = SPELL_GAP) -> DataFrame:
    """One row per spell: a run of a bowler's overs in an innings where each
    over follows the previous one by at most ``gap`` over numbers.

    Over numbers are zero-based; runs are those charged to the bowler, and a
    row whose extras parts are NULL adds no runs, as in the bowling figures.
    """
    per_over = _per_over(deliveries, rules)
    w = Window.partitionBy(*INNINGS_BOWLER).orderBy("over_num")
    starts = F.coalesce(F.col("over_num") - F.lag("over_num").over(w) > gap, F.lit(True))
    numbered = per_over.withColumn(
        "spell_no", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = numbered.groupBy(*INNINGS_BOWLER, "spell_no").agg(
        F.min("over_num").alias("first_over"),
        F.max("over_num").alias("last_over"),
        F.count(F.lit(1)).alias("overs"),
        F.sum("balls").cast("bigint").alias("balls"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.sum("wickets").cast("bigint").alias("wickets"))
    return g.withColumn("economy", exact_r2(F.col("runs") * rules.balls_per_over, F.col("balls")))


def dot_ball_pressure(deliveries: DataFrame, rules: Rules = DEFAULT_RULES, min_dots: int = 3) -> DataFrame:
    """Per bowler: dot balls, streaks of consecutive dots in the bowler's own run of
    deliveries within an innings, and how often a credited wicket falls on a
    ball bowled straight after at least ``min_dots`` such dots, against the
    rate on the bowler's other balls.

    A streak counts when it reaches ``min_dots``; its length is measured where
    it ends, at the bowler's last ball of the innings or before a scoring ball.
    """
    w = Window.partitionBy(*INNINGS_BOWLER).orderBy("ball_seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last_break = F.max(F.when(~F.col("dot"), F.col("pos"))).over(before)
    rows = (latest(deliveries, "bowler", "runs_of_bat", "extras", "wicket_type")
            .select(*INNINGS_BOWLER, "ball_seq", is_dot().alias("dot"),
                    is_credited(rules=rules).alias("credited"))
            .withColumn("pos", F.row_number().over(w))
            .withColumn("dots_before", F.col("pos") - 1 - F.coalesce(last_break, F.lit(0)))
            .withColumn("ends_streak", F.col("dot") & ~F.coalesce(F.lead("dot").over(w), F.lit(False))))
    streak = F.when(F.col("ends_streak"), F.col("dots_before") + 1)
    pressed = F.col("dots_before") >= min_dots
    g = rows.groupBy("bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        F.count_if("dot").alias("dots"),
        F.count_if(streak >= min_dots).alias("dot_streaks"),
        F.coalesce(F.max(streak), F.lit(0)).alias("longest_dot_streak"),
        F.count_if(pressed).alias("pressure_balls"),
        F.count_if(pressed & F.col("credited")).alias("pressure_wickets"),
        F.count_if(~pressed).alias("other_balls"),
        F.count_if(~pressed & F.col("credited")).alias("other_wickets"))
    return (g.withColumn("pressure_wicket_pct", exact_r2(F.col("pressure_wickets") * 100, F.col("pressure_balls")))
            .withColumn("other_wicket_pct", exact_r2(F.col("other_wickets") * 100, F.col("other_balls"))))


def matchup_ratings(deliveries: DataFrame, rules: Rules = DEFAULT_RULES, prior_balls: int = 30) -> DataFrame:
    """Head-to-head rates shrunk towards the bowler's own overall rates.

    Each pair's runs per ball and credited dismissals per ball are blended
    with the bowler's rates over all batters, weighted as ``prior_balls``
    balls, so a pair seen for six balls cannot top the table on luck:
    shrunk = (pair total + prior_balls * bowler rate) / (pair balls + prior_balls).
    """
    pairs = (latest(deliveries, "bowler", "striker", "runs_of_bat", "wicket_type", "player_dismissed")
             .groupBy("bowler", "striker")
             .agg(F.count(F.lit(1)).alias("balls"),
                  F.sum("runs_of_bat").cast("bigint").alias("runs"),
                  F.count_if(is_credited(rules=rules) &
                             (F.col("player_dismissed") == F.col("striker"))).alias("dismissals")))
    # One window per bowler over the bowler's pairs: at most one row per batter faced.
    per_bowler = Window.partitionBy("bowler")
    total = {c: F.sum(c).over(per_bowler) for c in ("balls", "runs", "dismissals")}
    k = F.lit(float(prior_balls))
    rpb = total["runs"] / total["balls"]
    dpb = total["dismissals"] / total["balls"]
    return (pairs
            .withColumn("bowler_strike_rate", F.round(rpb * 100, 2))
            .withColumn("strike_rate", exact_r2(F.col("runs") * 100, F.col("balls")))
            .withColumn("shrunk_strike_rate",
                        F.round((F.col("runs") + k * rpb) / (F.col("balls") + k) * 100, 2))
            .withColumn("shrunk_dismissals_per_100",
                        F.round((F.col("dismissals") + k * dpb) / (F.col("balls") + k) * 100, 2)))


def _per_over(deliveries: DataFrame, rules: Rules) -> DataFrame:
    """Legal balls, charged runs and credited wickets per match, innings, over and bowler."""
    return (latest(deliveries, "bowler", "over", "runs_of_bat", "extras", "wides", "noballs",
                   "byes", "legbyes", "wicket_type")
            .groupBy(*INNINGS_BOWLER, over_num().alias("over_num"))
            .agg(F.count_if(is_legal_ball()).alias("balls"),
                 F.sum(conceded()).alias("runs"),
                 F.count_if(is_credited(rules=rules)).alias("wickets")))


def bowling_pairs(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per pair of bowlers: how long they bowled in tandem from the two ends.

    A tandem stretch is a run of consecutive overs of an innings bowled
    alternately by the same two bowlers, at least one over each.  Overs with
    more than one bowler name break a stretch.  The over at a change of
    partner belongs to both stretches it joins.  Per pair: stretches, matches,
    overs, legal balls, charged runs, credited wickets and economy.
    """
    innings = ["match_id", "innings"]
    per_over = _per_over(deliveries, rules).repartition(*innings)
    # Both windows below and the stretch aggregation reuse this partitioning by innings.
    single = per_over.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*innings, "over_num")))
    w = Window.partitionBy(*innings).orderBy("over_num")
    lag1 = {c: F.lag(c, 1).over(w) for c in ("bowler", "over_num", "balls", "runs", "wickets")}
    linked = (single.filter(F.col("_n") == 1)
              .withColumn("link", F.coalesce((F.col("over_num") == lag1["over_num"] + 1) &
                                             (F.col("bowler") != lag1["bowler"]), F.lit(False)))
              .withColumn("partner", lag1["bowler"])
              .withColumn("prev", F.struct(lag1["balls"].alias("balls"), lag1["runs"].alias("runs"),
                                           lag1["wickets"].alias("wickets"))))
    lag2 = {c: F.lag(c, 1).over(w) for c in ("link", "partner")}
    # A link continues the previous stretch when the partner's partner is this bowler.
    started = (linked
               .withColumn("start", F.col("link") & ~F.coalesce(lag2["link"] & (lag2["partner"] == F.col("bowler")),
                                                                 F.lit(False)))
               .withColumn("stretch", F.sum(F.col("start").cast("int")).over(
                   w.rowsBetween(Window.unboundedPreceding, 0))))
    own = F.struct(F.col("balls"), F.col("runs"), F.col("wickets"))
    overs = (started.filter("link")
             .select(*innings, "stretch",
                     F.least("bowler", "partner").alias("bowler_a"),
                     F.greatest("bowler", "partner").alias("bowler_b"),
                     F.explode(F.filter(F.array(own, F.when(F.col("start"), F.col("prev"))),
                                        lambda s: s.isNotNull())).alias("o")))
    stretches = overs.groupBy(*innings, "stretch", "bowler_a", "bowler_b").agg(
        F.count(F.lit(1)).alias("overs"), F.sum("o.balls").alias("balls"),
        F.sum("o.runs").alias("runs"), F.sum("o.wickets").alias("wickets"))
    g = stretches.groupBy("bowler_a", "bowler_b").agg(
        F.count(F.lit(1)).alias("stretches"),
        F.count_distinct("match_id").alias("matches"),
        F.sum("overs").cast("bigint").alias("overs"),
        F.sum("balls").cast("bigint").alias("balls"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
        F.sum("wickets").cast("bigint").alias("wickets"))
    return g.withColumn("economy", exact_r2(F.col("runs") * rules.balls_per_over, F.col("balls")))


def venue_adjusted_impact(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per bowler, innings (1 and 2) and phase: economy against the scoring rate
    of the grounds the overs were bowled at.

    A venue's baseline for an innings and phase is its runs per over across
    every match in the feed, all bowlers together.  Each over of a bowler is
    judged against the baseline of its own venue, innings and phase; the
    impact is the mean of (baseline - runs charged) over the bowler's overs,
    positive when the bowler concedes less than the ground usually yields.
    """
    ph = phase(F.col("over_num"), rules)
    overs = (latest(deliveries, "venue", "bowler", "over", "runs_of_bat", "extras", "byes", "legbyes")
             .filter(F.col("innings").isin(1, 2))
             .groupBy("match_id", "innings", "venue", over_num().alias("over_num"), "bowler")
             .agg(F.sum(team_runs()).alias("team_runs"), F.sum(conceded()).alias("conceded"))
             .withColumn("phase", ph)
             .filter(F.col("phase").isNotNull()))
    # The over rows feed both the baselines and the bowler rows; stored once,
    # the feed is scanned and de-duplicated once instead of twice.
    overs = materialize(overs, "venue_overs")
    keys = ["venue", "innings", "phase"]
    # Baselines hold one row per venue, innings and phase; adaptive execution
    # broadcasts them once their measured size is under its threshold.
    baselines = (overs.groupBy(*keys, "match_id", "over_num").agg(F.sum("team_runs").alias("_r"))
                 .groupBy(*keys).agg((F.sum("_r") / F.count(F.lit(1))).alias("venue_rate")))
    g = overs.join(baselines, keys, "inner").groupBy("bowler", "innings", "phase").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("overs_bowled"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("bigint").alias("runs_conceded"),
        F.sum("venue_rate").alias("_b"))
    n = F.col("overs_bowled")
    return g.select("bowler", "innings", "phase", "matches", "overs_bowled", "runs_conceded",
                    F.round(F.col("_b") / n, 2).alias("venue_baseline"),
                    exact_r2(F.col("runs_conceded"), n).alias("bowler_economy"),
                    F.round((F.col("_b") - F.col("runs_conceded")) / n, 2).alias("impact"))


def chase_pressure_swing(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per bowler in chases: how much the required rate rose across the
    bowler's overs.

    An over's swing is the required rate at the start of the next over of the
    chase minus the rate at its own start; positive means the bowler left the
    batting side a harder task.  It is NULL when the chase has no next over
    (the last over, a finished chase or a gap in the over numbers) or either
    rate is NULL.  The rate is the rating job's (runs needed over overs left,
    capped at 36), computed on the latest version of each delivery.  Two
    bowlers sharing an over each get its whole swing.
    """
    d = latest(deliveries, "bowler", "over", "runs_of_bat", "extras", "wides", "noballs", "byes",
               "legbyes", "wicket_type", "final_or_needed_score", "match_no")
    chases = d.filter(F.col("innings") == 2).withColumn("pitch_surface_type", F.lit(None).cast("string"))
    # Stored once: the rates and the bowlers' overs are both read from these rows.
    facts = materialize(over_facts(chases, rules), "chase-facts")
    state = chase_state(facts, rules)
    # One window per chase over its per-over state rows: at most a few dozen rows.
    w = Window.partitionBy("match_id").orderBy("over_num")
    nxt = F.when(F.lead("over_num").over(w) == F.col("over_num") + 1, F.lead("required_rr").over(w))
    swings = state.withColumn("swing", (nxt - F.col("required_rr")).cast("decimal(9,2)"))
    rows = (facts.select("match_id", "over_num", "bowler").distinct()
            .join(swings.select("match_id", "over_num", "swing"), ["match_id", "over_num"], "inner"))
    g = rows.groupBy("bowler").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("overs"),
        F.count("swing").alias("overs_with_swing"),
        F.sum("swing").cast("decimal(18,2)").alias("total_swing"),
        F.sum(cents(F.col("swing"))).alias("_s"))
    return g.select("bowler", "matches", "overs", "overs_with_swing", "total_swing",
                    exact_r2(F.col("_s"), F.col("overs_with_swing") * 100).alias("mean_swing"))
