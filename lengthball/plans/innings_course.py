"""How innings run their course: batters' survival, the worth of overs and wickets in hand, and what comes before a wicket.

All of it reads the clean feed, one row per delivery in its latest version.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, NOT_OUT_KIND, Rules
from lengthball.functions.cricket import is_credited, over_num, team_runs
from lengthball.sources.tables import materialize

#: Wickets that end an innings.
ALL_OUT = 10


def is_wicket() -> Column:
    """True when a delivery costs the batting side a wicket."""
    return F.coalesce(F.col("wicket_type") != NOT_OUT_KIND, F.lit(False))


def batter_innings(clean: DataFrame) -> DataFrame:
    """(batter, balls, out) for every innings of every batter: the balls faced, and whether the batter was dismissed.

    A batter takes part as striker, at the other end, or by being dismissed.
    """
    faced = F.coalesce(F.col("wides"), F.lit(0)) == 0
    part = lambda name, balls, out: F.struct(F.col(name).alias("batter"), balls.cast("int").alias("balls"), out.alias("out"))
    no = F.lit(False)
    parts = F.explode(F.array(part("striker", faced, no), part("non_striker", no, no), part("player_dismissed", no, is_wicket())))
    return (clean.where(F.col("innings").isin(1, 2)).select("match_id", "innings", parts.alias("_p")).where("_p.batter IS NOT NULL")
            .groupBy("match_id", "innings", F.col("_p.batter").alias("batter"))
            .agg(F.sum("_p.balls").alias("balls"), F.max("_p.out").alias("out")).select("batter", "balls", "out"))


def batter_survival(clean: DataFrame) -> DataFrame:
    """Each batter's chance of still being in after any number of balls, by the product-limit method.

    A not-out innings shows only that the batter lasted so long: it counts among
    those at risk up to its length and never as a dismissal.
    """
    lengths = batter_innings(clean).groupBy("batter", "balls").agg(
        F.count(F.lit(1)).alias("_innings"), F.count_if("out").alias("dismissals"))
    order = Window.partitionBy("batter").orderBy("balls")  # as many rows as a batter has different lengths
    at_risk = F.sum("_innings").over(order.rowsBetween(0, Window.unboundedFollowing))
    left = lengths.withColumn("at_risk", at_risk).withColumn("_stays", 1 - F.col("dismissals") / F.col("at_risk"))
    survival = F.product("_stays").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return left.select("batter", "balls", "at_risk", "dismissals", survival.alias("survival"))


def falling_both_ways(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The values nearest to ``means`` (weighted least squares) that never fall along the first axis or rise along the second.

    A block of cells takes its mean unless some part of it, closed towards the
    larger end, lies above the rest; then that part and the rest are fitted apart.
    The best such part has a border that only steps one way, so it is found by
    going through the columns once.
    """
    fitted, (n, m) = means.astype(float), means.shape
    blocks = [weights > 0]
    while blocks:
        block = blocks.pop()
        mean = np.average(means[block], weights=weights[block])
        excess = np.where(block, weights * (means - mean), 0.0)
        # gain[t, c]: the excess of column c from row t on; a border may only move up from column to column
        gain = np.vstack((np.cumsum(excess[::-1], axis=0)[::-1], np.zeros((1, m))))
        best, came = gain[:, 0].copy(), np.zeros((n + 1, m), int)
        for c in range(1, m):
            top = np.maximum.accumulate(best)
            came[:, c] = np.maximum.accumulate(np.where(best >= top, np.arange(n + 1), 0))
            best = gain[:, c] + top
        border, t = np.empty(m, int), int(best.argmax())
        for c in range(m - 1, -1, -1):
            border[c], t = t, came[t, c]
        upper = block & (np.arange(n)[:, None] >= border)
        if best.max() <= 1e-9 * np.abs(excess).sum() or not upper.any() or (upper == block).all():
            fitted[block] = mean
        else:
            blocks += [upper, block & ~upper]
    return fitted


def expected_runs_remaining(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Expected runs still to come by overs left and wickets lost, from first innings that ran their course.

    The plain means are smoothed so that no side is expected to score more with
    fewer overs or wickets in hand; ``resource_share`` is the part of a full
    innings' runs that is left.
    """
    last = rules.total_overs - 1
    overs = (clean.where((F.col("innings") == 1) & over_num().between(0, last)).groupBy("match_id", over_num().alias("over_num"))
             .agg(F.sum(team_runs()).alias("runs"), F.count_if(is_wicket()).alias("wickets")))
    innings = Window.partitionBy("match_id")  # at most one row an over
    before, from_here = (innings.orderBy("over_num").rowsBetween(*r) for r in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
    ended = (F.max("over_num").over(innings) == last) | (F.sum("wickets").over(innings) >= ALL_OUT)
    cases = overs.select((rules.total_overs - F.col("over_num")).alias("overs_left"), F.coalesce(F.sum("wickets").over(before), F.lit(0)).alias("wickets_lost"),
                         F.sum("runs").over(from_here).alias("runs_left"), ended.alias("ended")).where("ended")
    # One row for each number of overs and wickets.
    cells = cases.groupBy("overs_left", "wickets_lost").agg(F.count(F.lit(1)).alias("cases"), F.avg("runs_left").alias("mean_runs")).collect()
    schema = "overs_left int, wickets_lost long, cases long, mean_runs double, expected_runs double, resource_share double"
    if not cells:
        return clean.sparkSession.createDataFrame([], schema)
    shape = (rules.total_overs + 1, max(c.wickets_lost for c in cells) + 1)
    weights, means = np.zeros(shape), np.zeros(shape)
    for c in cells:
        weights[c.overs_left, c.wickets_lost], means[c.overs_left, c.wickets_lost] = c.cases, c.mean_runs
    fitted = falling_both_ways(weights, means)
    full = float(fitted[rules.total_overs, 0]) if weights[rules.total_overs, 0] else 0.0
    return clean.sparkSession.createDataFrame(
        [(*c, x := float(fitted[c.overs_left, c.wickets_lost]), x / full if full else None) for c in cells], schema)


def wicket_build_up(clean: DataFrame, max_length: int = 6, min_share: float = 0.001, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Runs of deliveries that wickets follow more often than they follow any delivery.

    A delivery's sign is W for a wicket, E for a wide or no-ball, else the runs
    off the bat.  Returned are the sequences of up to ``max_length`` signs that
    come before at least ``min_share`` of all deliveries, with a lift above 1.
    """
    extra = (F.coalesce("wides", F.lit(0)) > 0) | (F.coalesce("noballs", F.lit(0)) > 0)
    sign = F.when(is_wicket(), "W").when(extra, "E").otherwise(F.col("runs_of_bat").cast("string"))
    credited = F.coalesce(is_credited(rules=rules), F.lit(False))
    balls = materialize(clean.select("match_id", "innings", "ball_seq", sign.alias("sign"), credited.alias("credited")), "signs")
    every = balls.agg(F.count(F.lit(1)).alias("balls"), F.count_if("credited").alias("wickets")).first()
    before = F.collect_list("sign").over(Window.partitionBy("match_id", "innings").orderBy("ball_seq").rowsBetween(-max_length, -1))
    tails = F.transform(F.sequence(F.lit(1), F.size("_before")), lambda k: F.array_join(F.slice("_before", -k, k), " "))
    found = (balls.withColumn("_before", before).where(F.size("_before") > 0).select("credited", F.explode(tails).alias("sequence"))
             .groupBy("sequence").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("credited").alias("wickets")))
    lift = (F.col("wickets") / F.col("occurrences")) / F.lit((every.wickets or 1) / (every.balls or 1))
    return found.where(F.col("occurrences") >= min_share * every.balls).withColumn("lift", lift).where("lift > 1")
