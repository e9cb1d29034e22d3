"""Players ranked by whom they beat: a random walk over dismissals and runs.

Each batter hands its score to the bowlers who dismissed it, each bowler to the
batters who scored off it, so a success against a strong opponent counts more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.cricket import is_credited
from lengthball.plans.economy import add_up
from lengthball.sources.tables import materialize, together

#: Share of a score that is handed on, and how far from a fixed point the scores may end, summed over all players.
HANDED_ON, TOLERANCE = 0.85, 1e-10
STEPS, MOST_ROUNDS = 4, 60


def encounters(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """All players (role, name), and who hands how much to whom (role, name, to_role, to_name, weight)."""
    balls = clean.where(F.col("innings").isin(1, 2))
    named = lambda role, column: F.struct(F.lit(role).alias("role"), F.col(column).alias("name"))
    players = (balls.select(F.explode(F.array(named("bowler", "bowler"), named("batter", "striker"), named("batter", "player_dismissed"))).alias("p"))
               .select("p.*").where("name IS NOT NULL").distinct())
    ends = lambda role, name, to_role, to_name: [F.lit(role).alias("role"), F.col(name).alias("name"), F.lit(to_role).alias("to_role"),
                                                 F.col(to_name).alias("to_name")]
    out = balls.where(is_credited(rules=rules) & F.col("player_dismissed").isNotNull()).select(
        *ends("batter", "player_dismissed", "bowler", "bowler"), F.lit(1).cast("long").alias("weight"))
    scored = balls.select(*ends("bowler", "bowler", "batter", "striker"), F.col("runs_of_bat").cast("long").alias("weight"))
    return players, add_up(out.unionByName(scored), ["role", "name", "to_role", "to_name"]).where("weight > 0")


def dominance_rank(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(role, name, score) for every player; scores sum to 1.

    Every player gets a small equal share, and what others hand on in proportion
    to dismissals or runs; who has nobody to hand to shares with all alike.
    Scores of bowlers and batters would swing against each other for long, since
    each side is fed by the other, so every few steps a weighted mean of the last
    two takes the swing out.  The walk ends when another step changes nothing.
    """
    players, handed = encounters(clean, rules)
    key = ["role", "name"]
    handed = materialize(handed, "encounters")
    players = materialize(players.join(handed.groupBy(*key).agg(F.sum("weight").alias("total")), key, "left")
                          .withColumn("id", F.monotonically_increasing_id()), "players")
    n = players.count()
    to = players.select(F.col("role").alias("to_role"), F.col("name").alias("to_name"), F.col("id").alias("to"))
    shares = (handed.join(players.where("total IS NOT NULL").hint("merge"), key).join(to.hint("merge"), ["to_role", "to_name"])
              .select("id", "to", (F.col("weight") / F.col("total")).alias("share")))
    # Every step joins the shares again: they stay where they are, and only scores move.
    shares = together(shares, "id").persist()
    scores = players.select("id", F.col("total").isNull().alias("idle"), F.lit(1 / max(n, 1)).alias("score"), F.lit(1.0).alias("moved"))
    for _ in range(MOST_ROUNDS if n else 0):
        for step in range(STEPS):
            # The players without anyone to hand to, as one sum that Spark works out with the step.
            idle = scores.select(F.coalesce(F.sum(F.when(F.col("idle"), F.col("score"))), F.lit(0.0))).scalar()
            got = (shares.join(scores.select("id", "score").hint("shuffle_hash"), "id").groupBy(F.col("to").alias("id"))
                   .agg(F.sum(F.col("share") * F.col("score")).alias("got")))
            new = (1 - HANDED_ON) / n + HANDED_ON * (F.coalesce("got", F.lit(0.0)) + idle / n)
            after = scores.join(got.hint("shuffle_hash"), "id", "left").withColumn("new", new)
            moved = F.abs(F.col("new") - F.col("score"))
            if step == STEPS - 2:
                after = after.withColumn("new", (F.col("new") + HANDED_ON * F.col("score")) / (1 + HANDED_ON))
            scores = materialize(after.select("id", "idle", F.col("new").alias("score"), moved.alias("moved")), "scores")
        if scores.agg(F.sum("moved")).first()[0] <= TOLERANCE:
            break
    shares.unpersist()
    return players.select(*key, "id").join(scores.select("id", "score").hint("merge"), "id").select(*key, "score")
