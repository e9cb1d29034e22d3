"""Do the ratings tell skill from luck?  Each season's ranking is held against the one of all later seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthball.plans.economy import add_up
from lengthball.plans.ranking import Ratings
from lengthball.plans.snapshots import MatchSums

#: The compared measures: the ratings, and plain economy and wickets beside them.
MEASURES = ("combined_z_score", "economy_impact", "wicket_impact_per_over", "economy", "wickets_per_over")


def rating_backtest(by_season: Ratings) -> DataFrame:
    """Per season and measure: how far it repeats, and how far it predicts the later combined score.

    ``by_season`` holds ratings grouped by season.  The feed is cut after every
    season but the last; both parts are ranked, and bowlers ranked in both are
    compared by rank correlation, equal values sharing their mean rank.  A
    correlation is NULL if either side has fewer than two different values.
    """
    # One number per season played.
    seasons = sorted(r[0] for r in by_season.facts.select("season").distinct().collect())[:-1]
    schema = "season int, measure string, bowlers long, repeats double, predicts double"
    if not seasons:
        return by_season.facts.sparkSession.createDataFrame([], schema)
    # Part 2k is everything up to season k, part 2k + 1 what came later.
    parts = F.explode(F.array(*[F.when(F.col("season") <= s, 2 * k).otherwise(2 * k + 1) for k, s in enumerate(seasons)]))

    def add(rows: DataFrame, keys: list) -> DataFrame:
        return add_up(add_up(rows, ["season", *keys]).withColumn("part", parts).drop("season"), ["part", *keys])

    sums = MatchSums.of(by_season.facts, by_season.wicket_values, by_season.rules, ("season",))
    ranked = sums.ratings(add, by_season.batters, "part", by_season.rules).zscore_ranking
    given = add(by_season.facts.where(F.col("innings").isin(1, 2)).select("season", "bowler", "conceded"), ["bowler"])
    both = (ranked.where("combined_z_score IS NOT NULL").join(given, ["part", "bowler"], "left")
            .withColumn("economy", F.col("conceded") / F.col("total_overs")).withColumn("wickets_per_over", F.col("total_wickets") / F.col("total_overs"))
            .select(F.floor(F.col("part") / 2).alias("cut"), (F.col("part") % 2).alias("later"), "bowler", *[F.col(m).cast("double").alias(m) for m in MEASURES]))
    before, after = (both.where(F.col("later") == later).select("cut", "bowler", *[F.col(m).alias(f"{m}_{later}") for m in MEASURES]) for later in (0, 1))
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_0").alias("x"), F.col(f"{m}_1").alias("y"),
                                        F.col("combined_z_score_1").alias("z")) for m in MEASURES]))
    pairs = before.join(after, ["cut", "bowler"]).select("cut", each.alias("p")).select("cut", "p.*")

    def place(column: str):
        group = Window.partitionBy("cut", "measure")  # the bowlers ranked on both sides of one season's end
        return F.rank().over(group.orderBy(column)) + (F.count(F.lit(1)).over(Window.partitionBy("cut", "measure", column)) - 1) / 2

    placed = pairs.select("cut", "measure", *[place(c).cast("double").alias(c) for c in "xyz"])
    varied = lambda c: F.min(c) < F.max(c)
    found = placed.groupBy("cut", "measure").agg(F.count(F.lit(1)).alias("bowlers"), F.when(varied("x") & varied("y"), F.corr("x", "y")).alias("repeats"),
                                                 F.when(varied("x") & varied("z"), F.corr("x", "z")).alias("predicts"))
    every = by_season.facts.sparkSession.createDataFrame([(k, s, m) for k, s in enumerate(seasons) for m in MEASURES], "cut long, season int, measure string")
    return every.join(found, ["cut", "measure"], "left").select("season", "measure", F.coalesce("bowlers", F.lit(0)).alias("bowlers"), "repeats", "predicts")
