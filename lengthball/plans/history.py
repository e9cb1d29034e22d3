"""The overall ranking over time, and how far chance decides it.

Both rate many versions of the feed at once.  The history repeats over facts and
valued dismissals per season, under one more grouping key; the redraws only
repeat what each match adds to a bowler's ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthball.plans.ranking import Ratings
from lengthball.plans.snapshots import MatchSums
from lengthball.sources.tables import materialize, together

HISTORY_SCHEMA = ("as_of_season int, bowler string, total_matches bigint, total_overs bigint, total_wickets bigint, "
                  "combined_z_score double, rank bigint, previous_rank bigint")


def ranking_history(by_season: Ratings) -> DataFrame:
    """One ranking per season, each over everything up to that season.

    ``by_season`` holds ratings grouped by season.  Bowlers with equal published
    scores share a rank; ``previous_rank`` is the one of the season before, of
    those that the feed holds.
    """
    # One number per season played.
    seasons = sorted(r[0] for r in by_season.facts.select("season").distinct().collect())
    later = F.filter(F.array(*[F.lit(s) for s in seasons]).cast("array<int>"), lambda s: s >= F.col("season"))
    # Gathered by bowler before they are repeated, the rows needn't move again to be added up.
    snapshots = lambda rows: together(rows, "bowler").withColumn("as_of_season", F.explode(later)).drop("season")
    ranked = Ratings.from_parts(snapshots(by_season.facts), None, snapshots(by_season.wicket_values), by_season.batters,
                                by_season.rules, ("as_of_season",)).zscore_ranking
    place = F.rank().over(Window.partitionBy("as_of_season").orderBy(F.col("combined_z_score").desc_nulls_last()))
    ranked = ranked.withColumn("rank", F.when(F.col("combined_z_score").isNotNull(), place).cast("bigint"))
    # A bowler has one row per season.
    own = Window.partitionBy("bowler").orderBy("as_of_season")
    before = F.array_max(F.filter(F.array(*[F.lit(s) for s in seasons]).cast("array<int>"), lambda s: s < F.col("as_of_season")))
    return ranked.select(
        "as_of_season", "bowler", "total_matches", "total_overs", "total_wickets", "combined_z_score", "rank",
        F.when(F.lag("as_of_season").over(own) == before, F.lag("rank").over(own)).alias("previous_rank"))


def redraws(matches: DataFrame, times: int, seed: int = 0) -> DataFrame:
    """``times`` samples, with replacement, of as many matches as ``matches`` lists.

    Returns ``redraw``, ``match_id`` and ``copy``, which tells apart a match's
    repeats within one sample.
    """
    # Numbers the matches from 0 without sorting them all in one task: a number within each group, plus the groups before.
    grouped = matches.select("match_id").distinct().withColumn("_g", F.pmod(F.xxhash64("match_id"), F.lit(1024)))
    sizes = grouped.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"))
    first = F.coalesce(F.sum("_n").over(Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("_g").orderBy("match_id")) - 1
    numbered = (grouped.withColumn("_i", place).join(sizes.withColumn("_first", first), "_g")
                .select("match_id", (F.col("_first") + F.col("_i")).alias("_place")))
    n = matches.select("match_id").distinct().count()
    picks = matches.sparkSession.range(n * times).select(
        (F.col("id") % times).alias("redraw"), F.col("id").alias("copy"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(n, 1))).alias("_place"))
    return picks.join(numbered, "_place").select("redraw", "match_id", "copy")


def ranking_confidence(ratings: Ratings, times: int = 200, seed: int = 0) -> DataFrame:
    """Each ranked bowler's score with the range it takes when the matches are redrawn ``times`` times."""
    # A match drawn several times adds as many times what it adds once.  Each match lists how often every redraw has it.
    drawn = redraws(ratings.facts, times, seed).groupBy("match_id", "redraw").agg(F.count(F.lit(1)).cast("tinyint").alias("_times"))
    found = drawn.groupBy("match_id").agg(F.map_from_entries(F.collect_list(F.struct(F.col("redraw").cast("int"), "_times"))).alias("_times"))
    per_redraw = F.transform(F.sequence(F.lit(0), F.lit(times - 1)), lambda k: F.coalesce(F.try_element_at("_times", k), F.lit(0).cast("tinyint")))
    drawn = materialize(found.select("match_id", per_redraw.alias("_times")), "redraws")
    sums = MatchSums.of(ratings.facts, ratings.wicket_values, ratings.rules)

    def add(per_match: DataFrame, keys: list) -> DataFrame:
        values = [c for c in per_match.columns if c not in (*keys, "match_id")]
        # A bowler's matches meet before they are repeated per redraw, so no repeated row crosses the network.
        own = together(per_match.join(drawn, "match_id"), "bowler")
        repeated = own.select(*keys, *values, F.posexplode("_times").alias("redraw", "_n")).where("_n > 0")
        return repeated.groupBy("redraw", *keys).agg(*[F.sum(F.col(c) * F.col("_n")).alias(c) for c in values])

    scores = sums.ratings(add, ratings.batters, "redraw", ratings.rules).zscore_ranking
    spread = scores.groupBy("bowler").agg(
        (F.count(F.lit(1)) / F.lit(times)).alias("ranked_share"),
        F.percentile("combined_z_score", F.array(F.lit(0.05), F.lit(0.95))).alias("_q"))
    return ratings.zscore_ranking.select("bowler", "combined_z_score").join(spread, "bowler", "left").select(
        "bowler", "combined_z_score", F.coalesce("ranked_share", F.lit(0.0)).alias("ranked_share"),
        F.col("_q")[0].alias("score_low"), F.col("_q")[1].alias("score_high"))
