"""Scoring rates of bowlers and batters that allow for the opponents each one faced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.functions.cricket import conceded, over_num
from lengthball.plans.clean import upsert
from lengthball.sources.tables import materialize, together


def _faced(deliveries: DataFrame) -> DataFrame:
    """Per role, name and opponent: deliveries, runs charged and runs beyond the over's usual ones."""
    rows = (upsert(deliveries).filter(F.col("innings").isin(1, 2) & conceded().isNotNull())
            .groupBy("innings", over_num().alias("over_num"), "bowler", "striker")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(conceded()).alias("runs")))
    rows = materialize(rows, "faced")
    usual = rows.groupBy("innings", "over_num").agg((F.sum("runs") / F.sum("n")).alias("usual"))
    pairs = rows.join(usual, ["innings", "over_num"]).groupBy("bowler", "striker").agg(
        F.sum("n").alias("n"), F.sum("runs").alias("runs"), F.sum(F.col("runs") - F.col("n") * F.col("usual")).alias("beyond"))
    sides = F.explode(F.array(
        F.struct(F.lit("bowler").alias("role"), F.col("bowler").alias("name"), F.col("striker").alias("opponent")),
        F.struct(F.lit("batter").alias("role"), F.col("striker").alias("name"), F.col("bowler").alias("opponent"))))
    return materialize(pairs.select(sides.alias("_s"), "n", "runs", "beyond").select("_s.*", "n", "runs", "beyond"), "opponents")


def opponent_adjusted_rates(deliveries: DataFrame, prior: float = 60.0, precision: float = 1e-10) -> DataFrame:
    """Runs charged per six deliveries, as faced and against average opponents.

    Every bowler and every batter has an effect on the runs of a delivery; the
    effects fit all deliveries at once by least squares, each held towards zero
    as if by ``prior`` average deliveries.  They solve one linear equation per
    player.  Conjugate gradients find them with one join over the pairs of
    players per step; only four sums reach the driver.
    """
    faced = _faced(deliveries)
    players = materialize(faced.groupBy("role", "name").agg(
        F.sum("n").alias("n"), F.sum("runs").alias("runs"), F.sum("beyond").alias("left")).withColumn("id", F.monotonically_increasing_id()), "players")
    other = F.when(F.col("role") == "bowler", F.lit("batter")).otherwise(F.lit("bowler"))
    theirs = players.select(other.alias("role"), F.col("name").alias("opponent"), F.col("id").alias("opponent_id"))
    # Every step joins the pairs again: they stay where they are, and only what is known of the players moves.
    pairs = (faced.select("role", "name", "opponent", F.col("n").alias("_n")).join(players.select("role", "name", "id").hint("merge"), ["role", "name"])
             .join(theirs.hint("merge"), ["role", "opponent"]).select("id", "opponent_id", "_n"))
    pairs = together(pairs, "opponent_id").persist()
    weight = F.col("n") + F.lit(prior)
    state = players.select("id", "n", "left", F.lit(0.0).alias("effect"), (F.col("left") / weight).alias("step"))
    start = None
    while True:
        state = materialize(state, "effects")
        steps = state.select(F.col("id").alias("opponent_id"), F.col("step").alias("_theirs")).hint("shuffle_hash")
        pull = pairs.join(steps, "opponent_id").groupBy("id").agg(F.sum(F.col("_n") * F.col("_theirs")).alias("_pull"))
        moved = materialize(state.join(pull.hint("shuffle_hash"), "id").withColumn("change", weight * F.col("step") + F.col("_pull"))
                            .drop("_pull"), "changes")
        left, change = F.col("left"), F.col("change")
        rest, along, cross, square = moved.agg(F.sum(left * left / weight), F.sum(F.col("step") * change),
                                               F.sum(left * change / weight), F.sum(change * change / weight)).first()
        start = rest if start is None else start
        if not rest or not along or rest <= precision ** 2 * start:
            break
        size = rest / along
        turn = max(rest - 2 * size * cross + size * size * square, 0.0) / rest
        state = (moved.withColumn("effect", F.col("effect") + size * F.col("step"))
                 .withColumn("left", left - size * change)
                 .withColumn("step", F.col("left") / weight + turn * F.col("step")).drop("change"))
    pairs.unpersist()
    mean = players.filter(F.col("role") == "bowler").select(F.sum("runs") / F.sum("n")).scalar()
    return players.join(state.select("id", "effect").hint("merge"), "id").select(
        "role", "name", F.col("n").alias("deliveries"), (6 * F.col("runs") / F.col("n")).alias("raw_rate"),
        (6 * (mean + F.col("effect"))).alias("adjusted_rate"))
