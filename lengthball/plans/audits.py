"""Data-quality audits of the feed and the two lookups, and match-level reports.

Every audit is an aggregation or anti-join over the whole table, so its work
grows with the feed and partial aggregation keeps hot keys map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, NOT_OUT_KIND, Rules
from lengthball.functions.cricket import (
    ball_in_over, conceded, is_credited, is_legal_ball, normalize_wicket_type, over_num, phase,
    team_runs,
)
from lengthball.functions.exact import exact_r2
from lengthball.functions.names import fold_name, one_shorter
from lengthball.operators.lookup import with_surface
from lengthball.plans.reports import unmatched_batters

DELIVERY_KEY = ("match_id", "innings", "ball_seq")
# The feed never sends two different records of a delivery at one instant, so rows equal here are equal throughout.
RECORD_KEY = (*DELIVERY_KEY, "received_at")


def unmapped_venues(deliveries: DataFrame, venues: DataFrame) -> DataFrame:
    """Venue strings of the feed that equal no lookup venue name exactly."""
    per_venue = deliveries.groupBy("venue").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("match_id").alias("matches"))
    names = venues.select(F.col("venue_name").alias("venue")).distinct()
    return per_venue.join(names, "venue", "left_anti").select("venue", "deliveries", "matches")


def duplicate_venue_entries(venues: DataFrame) -> DataFrame:
    """Venue names listed more than once, with the surfaces they claim."""
    g = venues.groupBy("venue_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("pitch_surface_type")).alias("surfaces"),
        F.min("pitch_surface_type").alias("chosen_surface"))
    return g.filter(F.col("entries") > 1)


def duplicate_batter_entries(batters: DataFrame) -> DataFrame:
    """Batter names listed more than once; each listing doubles the wickets it joins."""
    g = batters.groupBy("Player").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("Average")).alias("averages"),
        F.count_if(F.col("Average").isNull()).alias("null_entries"))
    return g.filter(F.col("entries") > 1)


def exact_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Feed records received more than once, with their copy count."""
    return deliveries.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def late_deliveries(deliveries: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Records received more than ``threshold_seconds`` after the ball was bowled."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ball_time")
    late = deliveries.filter(delay_us > F.lit(threshold_seconds * 1_000_000))
    return (late.select("match_id", "innings", "ball_seq", "received_at", "ball_time",
                        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
            .dropDuplicates(["match_id", "innings", "ball_seq", "received_at"]))


def delivery_corrections(deliveries: DataFrame) -> DataFrame:
    """Deliveries received in more than one version: first and latest runs off the bat."""
    g = deliveries.groupBy(*DELIVERY_KEY).agg(
        F.countDistinct("received_at").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("runs_of_bat", "received_at").alias("first_runs_of_bat"),
        F.max_by("runs_of_bat", "received_at").alias("last_runs_of_bat"))
    return g.filter(F.col("versions") > 1)


def _label_reason(rules: Rules) -> F.Column:
    num, ball = over_num(), ball_in_over()
    return (F.when(~num.between(0, rules.total_overs - 1), F.lit("over"))
            .when(~ball.between(1, rules.balls_per_over), F.lit("ball"))
            .when(~F.col("innings").between(1, 4), F.lit("innings")))


def label_anomalies(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records whose over label or innings cannot be placed in a match."""
    return (deliveries.withColumn("reason", _label_reason(rules))
            .filter(F.col("reason").isNotNull())
            .select("match_id", "innings", "ball_seq", "received_at", "over", "reason")
            .dropDuplicates(["match_id", "innings", "ball_seq", "received_at"]))


def target_consistency_audit(deliveries: DataFrame) -> DataFrame:
    """Per match with both innings: stated first-innings total and target against the feed."""
    g = deliveries.filter(F.col("innings").isin(1, 2)).groupBy("match_id").agg(
        F.sum(F.when(F.col("innings") == 1, team_runs())).cast("bigint").alias("first_total"),
        F.max(F.when(F.col("innings") == 1, F.col("final_or_needed_score"))).alias("stated_first"),
        F.max(F.when(F.col("innings") == 2, F.col("final_or_needed_score"))).alias("stated_target"),
        F.count_if(F.col("innings") == 1).alias("_n1"), F.count_if(F.col("innings") == 2).alias("_n2"))
    return (g.filter((F.col("_n1") > 0) & (F.col("_n2") > 0))
            .select("match_id", "first_total", "stated_first", "stated_target",
                    (F.col("stated_first") != F.col("first_total")).alias("total_mismatch"),
                    (F.col("stated_target") != F.col("stated_first") + 1).alias("target_mismatch")))


def required_rate_extremes(chase_impact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Chase overs whose required rate hit the cap or went below zero."""
    kind = (F.when(F.col("required_rr") == F.lit(rules.rate_cap), F.lit("cap"))
            .when(F.col("required_rr") < 0, F.lit("negative")))
    return (chase_impact.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("match_id", "bowler", "over_num", "kind", "required_rr", "runs_needed_before_over"))


def wicket_type_spellings(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every raw dismissal kind, its normalised form and whether it is credited."""
    g = deliveries.filter(F.col("wicket_type").isNotNull()).groupBy("wicket_type").agg(
        F.count(F.lit(1)).alias("rows"))
    return g.select("wicket_type", "rows", normalize_wicket_type(rules=rules).alias("normalized"),
                    is_credited(rules=rules).alias("credited"))


def shared_overs(deliveries: DataFrame) -> DataFrame:
    """Overs in which more than one bowler name appears."""
    g = deliveries.groupBy("match_id", "innings", over_num().alias("over_num")).agg(
        F.array_sort(F.collect_set("bowler")).alias("bowlers"), F.count(F.lit(1)).alias("deliveries"))
    return g.filter(F.size("bowlers") > 1)


def batter_dismissal_profile(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dismissals per batter and normalised kind, with the number of different bowlers."""
    d = (deliveries.filter(F.col("wicket_type").isNotNull() & F.col("player_dismissed").isNotNull())
         .withColumn("wicket_type", normalize_wicket_type(rules=rules)))
    g = d.groupBy("player_dismissed", "wicket_type").agg(
        F.count(F.lit(1)).alias("dismissals"), F.countDistinct("bowler").alias("bowlers"))
    return g.withColumn("credited", is_credited(rules=rules))


def match_scorecard(deliveries: DataFrame) -> DataFrame:
    """Per match and innings: runs, wickets, legal balls, last label and stated score.

    Rows are added up per match, innings and texts first, which Spark does by
    hashing; taking the least text of every delivery at once would sort them all.
    """
    texts = ("venue", "batting_team", "bowling_team")
    added = deliveries.groupBy("match_id", "innings", *texts).agg(
        F.min("season").alias("season"),
        F.sum(team_runs()).alias("runs"),
        F.count_if(F.col("wicket_type").isNotNull() & (F.col("wicket_type") != F.lit(NOT_OUT_KIND))).alias("wickets"),
        F.count_if(is_legal_ball()).alias("legal_balls"),
        F.max("over").alias("last_label"),
        F.max("final_or_needed_score").alias("stated_score"),
        F.count(F.lit(1)).alias("deliveries"))
    return added.groupBy("match_id", "innings").agg(
        F.min("season").alias("season"), *[F.min(c).alias(c) for c in texts],
        *[F.sum(c).cast("bigint").alias(c) for c in ("runs", "wickets", "legal_balls")],
        F.max("last_label").alias("last_label"),
        F.max("stated_score").alias("stated_score"),
        F.sum("deliveries").alias("deliveries"))


def bowling_figures(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classic figures per match, innings and bowler."""
    g = deliveries.groupBy("match_id", "innings", "bowler").agg(
        F.count_if(is_legal_ball()).alias("balls"),
        F.sum(conceded()).cast("bigint").alias("runs"),
        F.count_if(is_credited(rules=rules)).alias("wickets"),
        F.count_if((F.col("runs_of_bat") == 0) & (F.col("extras") == 0)).alias("dots"))
    return g.withColumn("economy", exact_r2(F.col("runs") * rules.balls_per_over, F.col("balls")))


def bowler_batter_matchups(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Head-to-head record of every bowler against every striker faced."""
    g = deliveries.groupBy("bowler", "striker").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("runs_of_bat").cast("bigint").alias("runs"),
        F.count_if((F.col("runs_of_bat") == 0) & (F.col("extras") == 0)).alias("dots"),
        F.count_if(is_credited(rules=rules) & (F.col("player_dismissed") == F.col("striker"))).alias("dismissals"))
    return g.withColumn("strike_rate", exact_r2(F.col("runs") * 100, F.col("balls")))


def venue_scoring_baselines(deliveries: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue and innings: matches, runs, overs, runs per over and mean innings total."""
    per_over = (deliveries.filter(F.col("innings").isin(1, 2))
                .groupBy("venue", "innings", "match_id", over_num().alias("over_num"))
                .agg(F.sum(team_runs()).alias("_r")))
    per_match = per_over.groupBy("venue", "innings", "match_id").agg(
        F.count(F.lit(1)).alias("_o"), F.sum("_r").alias("_r"))
    g = per_match.groupBy("venue", "innings").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("_r").cast("bigint").alias("total_runs"),
        F.sum("_o").cast("bigint").alias("overs"))
    g = with_surface(g, venues, keep_score_range=True)
    return g.select("venue", "innings", "pitch_surface_type", "typical_score_range", "matches",
                    "total_runs", "overs",
                    exact_r2(F.col("total_runs"), F.col("overs")).alias("runs_per_over"),
                    exact_r2(F.col("total_runs"), F.col("matches")).alias("avg_innings_total"))


def surface_phase_economy(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """League-wide economy per surface, innings and phase, from the over-level facts."""
    f = facts.filter(F.col("innings").isin(1, 2)).withColumn("phase", phase(F.col("over_num"), rules))
    per_over = f.groupBy("pitch_surface_type", "innings", "phase", "match_id", "over_num").agg(
        F.sum("conceded").alias("_c"), F.sum("credited_wickets").alias("_w"))
    per_match = per_over.groupBy("pitch_surface_type", "innings", "phase", "match_id").agg(
        F.count(F.lit(1)).alias("_o"), F.sum("_c").alias("_c"), F.sum("_w").alias("_w"))
    g = per_match.groupBy("pitch_surface_type", "innings", "phase").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("_o").cast("bigint").alias("overs"),
        F.sum("_c").cast("bigint").alias("runs_conceded"), F.sum("_w").cast("bigint").alias("credited_wickets"))
    return g.select("pitch_surface_type", "innings", "phase", "matches", "overs", "runs_conceded",
                    exact_r2(F.col("runs_conceded"), F.col("overs")).alias("economy"), "credited_wickets")


def team_bowling_impact(deliveries: DataFrame, chase: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per bowling team, season and innings: overs, runs, economy, wickets and mean chase over impact.

    ``chase`` is the bowler-over chase table keyed by match, over and bowler.
    """
    d = deliveries.filter(F.col("innings").isin(1, 2))
    per_over = d.groupBy("bowling_team", "season", "innings", "match_id", over_num().alias("over_num")).agg(
        F.sum(conceded()).alias("_c"), F.count_if(is_credited(rules=rules)).alias("_w"))
    per_match = per_over.groupBy("bowling_team", "season", "innings", "match_id").agg(
        F.count(F.lit(1)).alias("_o"), F.sum("_c").alias("_c"), F.sum("_w").alias("_w"))
    g = per_match.groupBy("bowling_team", "season", "innings").agg(
        F.sum("_o").cast("bigint").alias("overs"), F.sum("_c").cast("bigint").alias("runs_conceded"),
        F.sum("_w").cast("bigint").alias("credited_wickets"))
    bo = (d.filter(F.col("innings") == 2)
          .select("bowling_team", "season", "match_id", over_num().alias("over_num"), "bowler").distinct()
          .join(chase.select("match_id", "over_num", "bowler", "over_impact"),
                ["match_id", "over_num", "bowler"], "left"))
    impact = bo.groupBy("bowling_team", "season").agg(
        F.sum((F.col("over_impact") * 100).cast("decimal(38,0)")).alias("_s"),
        F.count("over_impact").alias("_n")).withColumn("innings", F.lit(2))
    j = g.join(impact, ["bowling_team", "season", "innings"], "left")
    return j.select("bowling_team", "season", "innings", "overs", "runs_conceded",
                    exact_r2(F.col("runs_conceded"), F.col("overs")).alias("economy"), "credited_wickets",
                    exact_r2(F.col("_s"), F.col("_n") * 100).alias("avg_over_impact"))


def derived_batter_averages(deliveries: DataFrame) -> DataFrame:
    """Each batter's average from the feed: runs off the bat per dismissal.

    One scan gives every row's three names with what the row means for each.
    """
    def role(name: str, runs, balls, out, batting: bool) -> F.Column:
        return F.struct(F.col(name).alias("batter"), runs.cast("bigint").alias("_r"), balls.cast("int").alias("_b"),
                        out.cast("int").alias("_d"), F.lit(int(batting)).alias("_bat"))

    none = F.lit(0)
    faced = F.coalesce(F.col("wides"), none) == 0
    fell = F.coalesce(F.col("wicket_type") != F.lit(NOT_OUT_KIND), F.lit(False))
    roles = F.array(role("striker", F.col("runs_of_bat"), faced, none, True),
                    role("non_striker", none, none, none, True),
                    role("player_dismissed", none, none, fell, False))
    u = (deliveries.select("match_id", "innings", F.explode(roles).alias("_p")).select("match_id", "innings", "_p.*")
         .filter(F.col("batter").isNotNull()))
    per_inn = u.groupBy("batter", "match_id", "innings").agg(
        F.sum("_r").alias("_r"), F.sum("_b").alias("_b"), F.sum("_d").alias("_d"), F.max("_bat").alias("_bat"))
    g = per_inn.groupBy("batter").agg(
        F.sum("_bat").cast("bigint").alias("innings"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("runs"),
        F.sum("_b").cast("bigint").alias("balls"), F.sum("_d").cast("bigint").alias("dismissals"))
    return g.withColumn("average", exact_r2(F.col("runs"), F.col("dismissals")))


def batter_average_reconciliation(batters: DataFrame, derived: DataFrame) -> DataFrame:
    """Lookup rows against feed-derived averages, with a status for each."""
    counts = batters.groupBy("Player").agg(F.count(F.lit(1)).alias("_entries"))
    lk = batters.join(counts, "Player", "left").withColumn("_lk", F.lit(True))
    fd = derived.select(F.col("batter").alias("Player"), F.col("average").alias("feed_average"),
                        F.lit(True).alias("_fd"))
    j = lk.join(fd, "Player", "full_outer")
    status = (F.when(F.col("_lk").isNull(), F.lit("missing_in_lookup"))
              .when(F.col("_fd").isNull(), F.lit("missing_in_feed"))
              .when(F.col("_entries") > 1, F.lit("repeated_name"))
              .when(F.col("Average").isNull(), F.lit("null_average"))
              .otherwise(F.lit("ok")))
    return j.select(F.col("Player").alias("name"), F.col("Average").alias("lookup_average"), "feed_average",
                    status.alias("status"),
                    (F.col("Average") - F.col("feed_average").cast("double")).alias("difference"))


def player_name_variants(deliveries: DataFrame, batters: DataFrame) -> DataFrame:
    """Names that differ only in case, accents or surrounding spaces, across feed and lookup."""
    feed = (deliveries.select(F.explode(F.array("striker", "non_striker", "bowler", "player_dismissed")).alias("name"))
            .filter(F.col("name").isNotNull()).distinct().withColumn("_feed", F.lit(True)))
    lookup = batters.select(F.col("Player").alias("name")).distinct().withColumn("_lk", F.lit(True))
    names = feed.join(lookup, "name", "full_outer").withColumn("folded", fold_name(F.col("name"), trim=True))
    g = names.groupBy("folded").agg(
        F.array_sort(F.collect_list("name")).alias("variants"),
        F.max(F.coalesce(F.col("_feed"), F.lit(False))).alias("in_feed"),
        F.max(F.coalesce(F.col("_lk"), F.lit(False))).alias("in_lookup"))
    return g.filter(F.size("variants") > 1)


def suggest_batter_matches(deliveries: DataFrame, batters: DataFrame, max_distance: int = 2,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each dismissed batter missing from the lookup, the lookup names spelled most alike.

    Names are compared without case, accents and outer spaces.  Two names at most
    ``max_distance`` edits apart become equal when each loses at most that many
    characters, so joining on the shortened names finds every such pair without
    comparing all names with all others.
    """
    def shortened(names: DataFrame, name: str, folded: str) -> DataFrame:
        texts = F.array(F.col(folded))
        shorter = texts
        for _ in range(max_distance):
            shorter = F.array_distinct(one_shorter(shorter))
            texts = F.concat(texts, shorter)
        return names.select(name, folded, F.explode(F.array_distinct(texts)).alias("_key")).withColumn("_key", F.xxhash64("_key"))

    missing = unmatched_batters(deliveries, batters, rules).withColumn("_a", fold_name(F.col("player_dismissed"), trim=True))
    listed = batters.select(F.col("Player").alias("suggestion")).distinct().withColumn(
        "_b", fold_name(F.col("suggestion"), trim=True))
    # Each name becomes about a hundred rows, which Spark's estimate of a table's size leaves out: unasked, it would
    # send them all to every task through the driver.
    near = (shortened(missing, "player_dismissed", "_a").join(shortened(listed, "suggestion", "_b").hint("merge"), "_key")
            .select("player_dismissed", "suggestion", F.levenshtein("_a", "_b").alias("distance")).distinct()
            .filter(F.col("distance") <= max_distance))
    best = near.groupBy("player_dismissed").agg(F.min("distance").alias("distance"))
    wickets = (deliveries.filter(is_credited(rules=rules)).groupBy("player_dismissed")
               .agg(F.count(F.lit(1)).alias("wickets")))
    return (missing.select("player_dismissed").join(near.join(best, ["player_dismissed", "distance"]), "player_dismissed", "left")
            .join(wickets, "player_dismissed").select("player_dismissed", "suggestion", "distance", "wickets"))


def data_quality_summary(deliveries: DataFrame, batters: DataFrame, venues: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per known defect with its count, over the feed and both lookups."""
    d = deliveries
    delay_us = F.unix_micros("received_at") - F.unix_micros("ball_time")
    base = d.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("final_or_needed_score").isNull()).alias("null_score_rows"),
        F.count_if(F.col("wides").isNull() | F.col("noballs").isNull() | F.col("byes").isNull()
                   | F.col("legbyes").isNull()).alias("null_extras_part_rows"),
        F.count_if(F.col("innings").isin(3, 4)).alias("super_over_rows"),
        F.count_if(delay_us > F.lit(3600 * 1_000_000)).alias("late_rows"))
    # One reduction to versions per delivery serves both the repeats and the corrections.
    versions = d.groupBy(*DELIVERY_KEY).agg(F.countDistinct("received_at").alias("_v"))
    received = versions.agg(F.coalesce(F.sum("_v"), F.lit(0)).alias("_distinct"),
                            F.count_if(F.col("_v") > 1).alias("corrected_deliveries"))
    counts = {
        "unmapped_venues": unmapped_venues(d, venues),
        "unmatched_batters": unmatched_batters(d, batters, rules),
        "duplicate_venue_names": duplicate_venue_entries(venues),
        "duplicate_batter_names": duplicate_batter_entries(batters),
        "shared_overs": shared_overs(d),
        "label_anomalies": label_anomalies(d, rules),
    }
    # Both one-row aggregates side by side: stack them and add, never pairing rows.
    parts = {**dict.fromkeys(base.columns, base), **dict.fromkeys(received.columns, received)}
    side = lambda one: one.select(*[(F.col(c) if own is one else F.lit(0)).cast("bigint").alias(c)
                                    for c, own in parts.items()])
    m = side(base).unionByName(side(received)).agg(*[F.sum(c).alias(c) for c in parts])
    values = {c: F.col(c) for c in parts if c != "_distinct"} | {"exact_repeat_rows": F.col("rows") - F.col("_distinct")}
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check"), value.alias("value"))
                               for name, value in values.items()]))
    checks = [m.select(rows.alias("_c")).select("_c.*")]
    for name, df in counts.items():
        checks.append(df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("check"), "value"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.col("value").cast("bigint"))
