"""Entry points: each job reads the three tables from a folder of Parquet files
and returns its result as a DataFrame.

``folder`` holds ``deliveries.parquet``, ``batter_averages.parquet`` and
``venue_details.parquet``.  Jobs that publish tables write them under the
session's shared checkpoint folder (``spark.checkpoint.dir``) unless a
``tables`` root is given; every published table is replaced whole on rerun.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.plans import (
    audits, backtest, clean, dominance, economy, history, innings_course, insights, linkage, models, opponents, pressure, reports, selection, snapshots,
    turning_points, wickets,
)
from lengthball.plans.enrich import chase_over_impact as _chase_over_impact
from lengthball.plans.enrich import enrich_deliveries as _enrich
from lengthball.plans.enrich import over_summary as _over_summary
from lengthball.plans.incremental import PUBLISHED, publish_parts, rating_parts
from lengthball.plans.ranking import Ratings, parameter_sweep
from lengthball.sources.matches import parts_for
from lengthball.sources.readers import (
    Inputs, load_inputs, read_batter_averages, read_deliveries, read_table, read_venue_details,
)
from lengthball.sources.schemas import RATING_COLUMNS
from lengthball.sources.tables import Database, TableStore, materialize, passing_stages, shared_dir
from lengthball.streaming import feed


def _tables(spark: SparkSession, tables: str | None, folder: str) -> TableStore:
    """The tables published from ``folder``: under ``tables``, or a shared folder of their own."""
    return TableStore(tables or _state_root(spark, "tables", folder))


def _state_root(spark: SparkSession, kind: str, folder: str) -> str:
    """A state folder per job kind and input folder, on shared storage."""
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/lengthball/{kind}/{tag}"


def _match_state(spark: SparkSession, state: str | None, kind: str, folder: str) -> tuple[str, int]:
    """Where the match tables of a job lie, and their number of partitions.

    The number is part of the default place: when the feed has outgrown it, the
    next run starts anew with twice as many.
    """
    parts = parts_for(spark, f"{folder.rstrip('/')}/deliveries.parquet")
    return state or f"{_state_root(spark, kind, folder)}/{parts}-parts", parts


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_stream(spark, f"{folder.rstrip('/')}/deliveries.parquet")


def ratings(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> Ratings:
    inputs = load_inputs(spark, folder)
    return Ratings(inputs.deliveries, inputs.batters, inputs.venues, rules, by)


# Rating job and its tables.

def _publish_ratings(i: Inputs, store: TableStore | Database) -> dict:
    """Publishes the enriched feed and the rating tables; returns the latter by name."""
    with passing_stages(i.deliveries.sparkSession):
        r = Ratings(i.deliveries, i.batters, i.venues)
        # The feed is added up to overs once, for the match state of its deliveries and for the ratings.
        r.deliveries = store.publish(_enrich(i.deliveries, i.venues, chase_overs=r.chase_overs), "enriched_deliveries")
        return r.publish(store, PUBLISHED)


def _rating_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One rating table, published under its own name."""
    with passing_stages(spark):
        return _tables(spark, None, folder).publish(getattr(ratings(spark, folder), name), name)


def build_bowler_ratings(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """The whole rating job: publish the enriched feed and the nine rating tables,
    and return the published master summary."""
    published = _publish_ratings(load_inputs(spark, folder), _tables(spark, tables, folder))
    return published["master_summary"].orderBy(
        F.col("total_impact_score").desc_nulls_last(), F.col("bowler"))


def publish_ratings_database(spark: SparkSession, folder: str, database: str = "bowling") -> DataFrame:
    """Publish the inputs, the enriched feed and the rating tables as tables of one
    named database; returns each one's name and its rows as read by name."""
    store = Database(database, f"{shared_dir(spark)}/lengthball/databases/{database}")
    names = ("deliveries", "batter_averages", "venue_details")
    for name in names:
        store.publish(read_table(spark, folder, name), name)
    _publish_ratings(load_inputs(spark, folder), store)
    return reduce(DataFrame.unionByName, [
        spark.table(store.table(name)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count") for name in (*names, "enriched_deliveries", *PUBLISHED)])


def enrich_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return _tables(spark, None, folder).publish(_enrich(i.deliveries, i.venues), "enriched_deliveries")


def over_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return _tables(spark, None, folder).publish(_over_summary(i.deliveries, i.venues), "over_summary", ("innings",))


def chase_over_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _chase_over_impact(load_inputs(spark, folder).deliveries)


def first_innings_economy(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "first_innings_economy")


def first_innings_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder).first_innings_leaderboard.orderBy(
        F.col("avg_economy_diff").desc_nulls_last(), F.col("bowler"))


def second_innings_economy(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "second_innings_economy").orderBy(
        F.col("avg_over_impact").desc_nulls_last(), F.col("bowler"))


def phase_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "phase_impact")


def pitch_phase_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "pitch_phase_impact")


def wicket_values(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "wicket_values")


def wicket_values_folded(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return wickets.wicket_values_folded(i.deliveries, i.batters)


def wicket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "wicket_summary")


def overall_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "overall_impact").orderBy(
        F.col("weighted_overall_impact").desc_nulls_last(), F.col("bowler"))


def zscore_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "zscore_ranking").orderBy(
        F.col("combined_z_score").desc_nulls_last(), F.col("bowler"))


def master_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _rating_table(spark, folder, "master_summary").orderBy(
        F.col("total_impact_score").desc_nulls_last(), F.col("bowler"))


def best_overall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_overall(ratings(spark, folder).zscore_ranking)


def best_death(spark: SparkSession, folder: str, phase: str = "Death") -> DataFrame:
    return reports.best_in_phase(ratings(spark, folder).phase_impact, phase)


def best_powerplay(spark: SparkSession, folder: str, phase: str = "Powerplay") -> DataFrame:
    return reports.best_in_phase(ratings(spark, folder).phase_impact, phase)


def bowler_pitch_profile(spark: SparkSession, folder: str, bowler: str | None = None) -> DataFrame:
    r = ratings(spark, folder)
    return reports.bowler_pitch_profile(r.pitch_phase_impact, r.deliveries, bowler)


def unmatched_batters(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return reports.unmatched_batters(i.deliveries, i.batters)


def venue_pitch_mapping(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return reports.venue_pitch_mapping(i.deliveries, i.venues)


def positive_both_innings(spark: SparkSession, folder: str, more_than_matches: int = 5) -> DataFrame:
    r = ratings(spark, folder)
    return reports.positive_both_innings(r.first_innings_leaderboard, r.second_innings_economy,
                                         more_than_matches)


# Seasons.

def zscore_ranking_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder, by=("season",)).zscore_ranking


def phase_impact_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return ratings(spark, folder, by=("season",)).phase_impact


def bowler_season_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.bowler_season_trend(ratings(spark, folder, by=("season",)).phase_impact)


def ranking_history(spark: SparkSession, folder: str, database: str = "bowling") -> DataFrame:
    """The ranking after each season, kept as table ``ranking_history`` of ``database``."""
    store = Database(database, f"{shared_dir(spark)}/lengthball/databases/{database}")
    with passing_stages(spark):
        return store.fill(history.ranking_history(ratings(spark, folder, by=("season",))), "ranking_history",
                          StructType.fromDDL(history.HISTORY_SCHEMA))


def ranking_confidence(spark: SparkSession, folder: str, times: int = 200) -> DataFrame:
    return history.ranking_confidence(ratings(spark, folder), times)


def ratings_as_of(spark: SparkSession, folder: str, moments: Sequence[datetime] | None = None) -> DataFrame:
    """The master summary as known at each of many past moments, by default at the end of every month of the feed."""
    i = load_inputs(spark, folder)
    return snapshots.ratings_as_of(i.deliveries, i.batters, moments)


def rating_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far each season's ratings repeat and predict later ones, beside plain economy and wickets."""
    return backtest.rating_backtest(ratings(spark, folder, by=("season",)))


# Reports.

def surface_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Phase impact by pitch surface, by surface family and over all surfaces."""
    r = ratings(spark, folder)
    return economy.surface_rollup(r.facts, r.chase)


def venue_scoring_baselines(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return audits.venue_scoring_baselines(i.deliveries, i.venues)


def surface_phase_economy(spark: SparkSession, folder: str) -> DataFrame:
    return audits.surface_phase_economy(ratings(spark, folder).facts)


def surface_bowler_recommendations(spark: SparkSession, folder: str, k: int = 5,
                                   min_overs: int = 10) -> DataFrame:
    return insights.surface_bowler_recommendations(ratings(spark, folder).pitch_phase_impact, k, min_overs)


def team_bowling_impact(spark: SparkSession, folder: str) -> DataFrame:
    r = ratings(spark, folder)
    return audits.team_bowling_impact(r.deliveries, r.chase)


def match_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return audits.match_scorecard(load_inputs(spark, folder).deliveries)


def bowling_figures(spark: SparkSession, folder: str) -> DataFrame:
    return audits.bowling_figures(load_inputs(spark, folder).deliveries)


def bowler_batter_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return audits.bowler_batter_matchups(load_inputs(spark, folder).deliveries)


def phase_specialists(spark: SparkSession, folder: str, min_overs: int = 5) -> DataFrame:
    return insights.phase_specialists(ratings(spark, folder).phase_impact, min_overs).orderBy(
        F.col("margin").desc_nulls_last(), F.col("bowler"))


def similar_bowlers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every rated bowler, the others most like them, to find a replacement."""
    r = ratings(spark, folder)
    r.store_once("phase_impact")
    return selection.similar_bowlers(r.phase_impact, r.overall_impact, k)


def bowling_plan(spark: SparkSession, folder: str, min_overs: int = 5) -> DataFrame:
    """Who should bowl which over for each team, by impact in the innings and phase."""
    r = ratings(spark, folder)
    return selection.bowling_plan(r.deliveries, r.phase_impact, min_overs)


def bowler_match_log(spark: SparkSession, folder: str) -> DataFrame:
    r = ratings(spark, folder)
    return insights.bowler_match_log(r.facts, r.first_innings_economy, r.chase,
                                     insights.match_seasons(r.deliveries))


def bowler_form_index(spark: SparkSession, folder: str, decay: float = 0.8) -> DataFrame:
    deliveries = load_inputs(spark, folder).deliveries
    starts = deliveries.groupBy("match_id").agg(F.min("ball_time").alias("match_start"))
    return insights.form_index(bowler_match_log(spark, folder), starts, decay)


def wicket_value_above_expected(spark: SparkSession, folder: str) -> DataFrame:
    r = ratings(spark, folder)
    r.store_once("phase_impact")
    return insights.wicket_value_above_expected(r.phase_impact, r.wicket_values)


def batter_dismissal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.batter_dismissal_profile(load_inputs(spark, folder).deliveries)


def bowler_spells(spark: SparkSession, folder: str) -> DataFrame:
    return pressure.bowler_spells(load_inputs(spark, folder).deliveries)


def bowling_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pressure.bowling_pairs(load_inputs(spark, folder).deliveries)


def venue_adjusted_impact(spark: SparkSession, folder: str) -> DataFrame:
    return pressure.venue_adjusted_impact(load_inputs(spark, folder).deliveries)


def chase_pressure_swing(spark: SparkSession, folder: str) -> DataFrame:
    return pressure.chase_pressure_swing(load_inputs(spark, folder).deliveries).orderBy(
        F.col("mean_swing").desc_nulls_last(), F.col("bowler"))


def dot_ball_pressure(spark: SparkSession, folder: str, min_dots: int = 3) -> DataFrame:
    return pressure.dot_ball_pressure(load_inputs(spark, folder).deliveries, min_dots=min_dots).orderBy(
        F.col("pressure_wicket_pct").desc_nulls_last(), F.col("bowler"))


def matchup_ratings(spark: SparkSession, folder: str, prior_balls: int = 30) -> DataFrame:
    return pressure.matchup_ratings(load_inputs(spark, folder).deliveries, prior_balls=prior_balls)


# The course of an innings and of a career.

def _clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    return clean.upsert(load_inputs(spark, folder).deliveries)


def batter_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Each batter's chance of still being in after any number of balls faced."""
    return innings_course.batter_survival(_clean_feed(spark, folder))


def expected_runs_remaining(spark: SparkSession, folder: str) -> DataFrame:
    """Expected runs still to come by overs left and wickets lost."""
    return innings_course.expected_runs_remaining(_clean_feed(spark, folder))


def wicket_build_up(spark: SparkSession, folder: str, max_length: int = 6, min_share: float = 0.001) -> DataFrame:
    """Runs of deliveries that lead to wickets more often than usual."""
    return innings_course.wicket_build_up(_clean_feed(spark, folder), max_length, min_share)


def bowler_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady level in each bowler's career."""
    return turning_points.turning_points(bowler_form_index(spark, folder))


def dominance_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Bowlers scored by whom they dismiss and batters by whom they score off."""
    return dominance.dominance_rank(_clean_feed(spark, folder))


# Audits.

def unmapped_venues(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return audits.unmapped_venues(i.deliveries, i.venues)


def duplicate_venue_entries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_venue_entries(load_inputs(spark, folder).venues)


def duplicate_batter_entries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_batter_entries(load_inputs(spark, folder).batters)


def exact_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.exact_duplicate_deliveries(load_inputs(spark, folder).deliveries)


def late_deliveries(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    return audits.late_deliveries(load_inputs(spark, folder).deliveries, threshold_seconds)


def delivery_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delivery_corrections(load_inputs(spark, folder).deliveries)


def label_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return audits.label_anomalies(load_inputs(spark, folder).deliveries)


def target_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.target_consistency_audit(load_inputs(spark, folder).deliveries)


def required_rate_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.required_rate_extremes(_chase_over_impact(load_inputs(spark, folder).deliveries))


def wicket_type_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return audits.wicket_type_spellings(load_inputs(spark, folder).deliveries)


def shared_overs(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_overs(load_inputs(spark, folder).deliveries)


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return audits.data_quality_summary(i.deliveries, i.batters, i.venues)


def derived_batter_averages(spark: SparkSession, folder: str) -> DataFrame:
    return audits.derived_batter_averages(load_inputs(spark, folder).deliveries)


def batter_average_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return audits.batter_average_reconciliation(i.batters, audits.derived_batter_averages(i.deliveries))


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return audits.player_name_variants(i.deliveries, i.batters)


def suggest_batter_matches(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    i = load_inputs(spark, folder)
    return audits.suggest_batter_matches(i.deliveries, i.batters, max_distance)


def link_player_names(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings that may be one player, most probable first."""
    i = load_inputs(spark, folder)
    return linkage.link_player_names(i.deliveries, i.batters).orderBy(F.col("match_probability").desc(), "name", "other_name")


# Sensitivity, clusters, approximate statistics and models.

def ranking_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return parameter_sweep(ratings(spark, folder))


def bowler_archetype_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return insights.archetype_clusters(materialize(ratings(spark, folder).zscore_ranking, "ranking"))


def approx_economy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.economy_quantiles(ratings(spark, folder).phase_impact)


def approx_distinct_victims(spark: SparkSession, folder: str) -> DataFrame:
    return insights.distinct_victims(load_inputs(spark, folder).deliveries)


def approx_wicket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.wicket_value_quantiles(ratings(spark, folder).wicket_values)


def expected_over_runs_model(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return models.expected_over_runs(i.deliveries, i.venues)


def wicket_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return models.wicket_probability(i.deliveries, i.venues)


def chase_win_probability_added(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Every chase ball with the chance before it and the change it made.

    Publishes ``win_probability_by_bowler`` (summed swing, deliveries, matches) and
    ``win_probability_error``: the mean squared error on matches not learned from,
    beside that of always guessing the share of chases won.
    """
    store = _tables(spark, tables, folder)
    balls = store.publish(models.chase_win_probability(load_inputs(spark, folder).deliveries), "win_probability_added")
    store.publish(balls.groupBy("bowler").agg(
        F.sum("swing").alias("swing"), F.count(F.lit(1)).alias("deliveries"), F.countDistinct("match_id").alias("matches")),
        "win_probability_by_bowler")
    won = F.col("won").cast("double")
    store.publish(balls.agg(F.avg((F.col("win_probability") - won) ** 2).alias("error"),
                            F.var_pop(won).alias("constant_guess_error")), "win_probability_error")
    return balls


def opponent_adjusted_rates(spark: SparkSession, folder: str, prior: float = 60.0) -> DataFrame:
    return opponents.opponent_adjusted_rates(load_inputs(spark, folder).deliveries, prior)


# Loading, cleaning and incremental upkeep.

def load_deliveries(spark: SparkSession, folder: str, tables: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Publish the feed file, bound by name to the declared schema, as table ``deliveries``."""
    path = f"{folder.rstrip('/')}/deliveries.{fmt}"
    return _tables(spark, tables, folder).publish(read_deliveries(spark, path, fmt), "deliveries")


def load_batter_averages(spark: SparkSession, folder: str, tables: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    path = f"{folder.rstrip('/')}/batter_averages.{fmt}"
    return _tables(spark, tables, folder).publish(read_batter_averages(spark, path, fmt), "batter_averages")


def load_venue_details(spark: SparkSession, folder: str, tables: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    path = f"{folder.rstrip('/')}/venue_details.{fmt}"
    return _tables(spark, tables, folder).publish(read_venue_details(spark, path, fmt), "venue_details")


def upsert_deliveries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge the feed as it stands into the clean latest-version table.

    Merging rows again changes nothing, so every call merges the whole feed and
    rows that arrived since the last one are never missed.
    """
    tables = clean.clean_table(*_match_state(spark, state, "clean_deliveries", folder))
    tables.add(load_inputs(spark, folder).deliveries, "feed")
    return tables.table(spark, "deliveries")


def quarantine_deliveries(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    return clean.quarantine(load_inputs(spark, folder).deliveries, _tables(spark, tables, folder))


def rank_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    # The ranking doesn't depend on the surface, so venues aren't looked up.
    latest = clean.upsert(i.deliveries).select(*RATING_COLUMNS, F.lit(None).cast("string").alias("pitch_surface_type"))
    r = Ratings(materialize(latest, "latest-deliveries"), i.batters, None)
    return r.master_summary.orderBy(F.col("total_impact_score").desc_nulls_last(), F.col("bowler"))


def incremental_ratings_refresh(spark: SparkSession, folder: str, state: str | None = None,
                                tables: str | None = None) -> DataFrame:
    """Bring the published ratings up to date with the feed files that arrived since
    the last run, and return the master summary."""
    i, store = load_inputs(spark, folder), _tables(spark, tables, folder)
    root, n = _match_state(spark, state, "ratings_state", folder)
    parts = rating_parts(root, i.batters, i.venues, n)

    def publish() -> DataFrame:
        with passing_stages(spark):
            return publish_parts(parts, i.batters, i.venues, store)

    feed.follow(_feed(spark, folder), parts, publish)
    out = store.read(spark, "master_summary") if store.exists(spark, "master_summary") else publish()
    return out.orderBy(F.col("total_impact_score").desc_nulls_last(), F.col("bowler"))


# Streaming.

def stream_upsert_deliveries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feed.stream_upsert(_feed(spark, folder), *_match_state(spark, state, "stream_upsert", folder))


def stream_match_scorecard(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feed.stream_scorecard(_feed(spark, folder), *_match_state(spark, state, "stream_scorecard", folder))


def stream_phase_impact(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feed.stream_phase_impact(_feed(spark, folder), load_inputs(spark, folder).venues,
                                    *_match_state(spark, state, "stream_phase", folder))


def stream_enrich_deliveries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return feed.stream_enrich(_feed(spark, folder), load_inputs(spark, folder).venues,
                              *_match_state(spark, state, "stream_enrich", folder))


def stream_collapse_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """One alert for each time that a side lost three wickets within 12 deliveries, as the feed tells it so far."""
    return feed.stream_collapse_alerts(_feed(spark, folder), *_match_state(spark, state, "stream_collapses", folder))
