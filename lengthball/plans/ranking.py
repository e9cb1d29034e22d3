"""Standardised ranking and the master summary, and the wiring of the whole chain.

``Ratings`` builds every metric lazily from the three inputs, sharing the
over-level reduction, so asking for several outputs of one ``Ratings`` lets
Spark reuse the same exchanges.  ``by`` adds grouping keys carried from the
feed (such as ``season``); every window, join and statistic is then taken
within each key value.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.exact import cents, exact_r2
from lengthball.operators.lookup import with_surface
from lengthball.operators.stats import standardize
from lengthball.sources.tables import materialize
from lengthball.plans import economy, wickets
from lengthball.plans.enrich import bowler_chase, over_facts

ZSCORE_COLUMNS = ("bowler", "total_matches", "total_overs", "total_wickets", "economy_impact",
                  "wicket_impact_per_over", "avg_wicket_quality", "z_economy", "z_wicket",
                  "combined_z_score")

MASTER_COLUMNS = ("bowler", "total_matches", "total_overs", "total_wickets",
                  "first_innings_economy_diff", "second_innings_over_impact", "combined_economy_impact",
                  "avg_wicket_quality", "wickets_pp_1st", "wickets_mid_1st", "wickets_death_1st",
                  "wickets_pp_2nd", "wickets_mid_2nd", "wickets_death_2nd", "wicket_impact_per_over",
                  "z_economy", "z_wicket", "total_impact_score")

# The published tables each table is built from.
PUBLISH_DEPENDS = {
    "first_innings_leaderboard": ("first_innings_economy",),
    "wicket_summary": ("wicket_values",),
    "overall_impact": ("phase_impact",),
    "zscore_ranking": ("overall_impact", "wicket_summary"),
    "master_summary": ("zscore_ranking", "wicket_summary", "phase_impact"),
}


def zscore_ranking(overall: DataFrame, wicket_table: DataFrame, totals: DataFrame,
                   by: tuple = ()) -> DataFrame:
    """Qualified bowlers with a wicket, ranked by the sum of two population z-scores.

    Bowlers without a wicket row are left out of the rows and the statistics.
    The combined score rounds the sum of the unrounded z-scores.  The small
    qualified set is written to shared storage first, so the statistics and the
    rows read it instead of recomputing the chain.
    """
    q = (overall.select(*by, "bowler", "total_overs", F.col("weighted_overall_impact").alias("economy_impact"))
         .join(wicket_table.select(*by, "bowler", "total_wickets", "avg_wicket_quality", "wicket_impact_per_over"),
               [*by, "bowler"], "inner")
         .join(totals.select(*by, "bowler", F.col("matches").alias("total_matches")), [*by, "bowler"], "inner"))
    z = standardize(materialize(q, "qualified"), {"economy_impact": "_ze", "wicket_impact_per_over": "_zw"}, by)
    return z.select(*by, "bowler", "total_matches", "total_overs", "total_wickets", "economy_impact",
                    "wicket_impact_per_over", "avg_wicket_quality",
                    F.round("_ze", 2).alias("z_economy"), F.round("_zw", 2).alias("z_wicket"),
                    F.round(F.col("_ze") + F.col("_zw"), 2).alias("combined_z_score"))


def master_summary(ranking: DataFrame, wicket_table: DataFrame, phase_rows: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per ranked bowler with scores, wicket splits and the plain mean
    phase impact of each innings (each phase weighing the same)."""
    per_innings = phase_rows.groupBy(*by, "bowler").agg(
        *[x for inn in (1, 2) for x in (
            F.sum(F.when(F.col("innings") == inn, cents(F.col("impact")))).alias(f"_s{inn}"),
            F.count(F.when(F.col("innings") == inn, F.col("impact"))).alias(f"_n{inn}"))])
    means = per_innings.select(
        *by, "bowler",
        exact_r2(F.col("_s1"), F.col("_n1") * 100).alias("first_innings_economy_diff"),
        exact_r2(F.col("_s2"), F.col("_n2") * 100).alias("second_innings_over_impact"))
    splits = [name for name, _, _ in wickets.SPLITS]
    j = (ranking.join(wicket_table.select(*by, "bowler", *splits), [*by, "bowler"], "inner")
         .join(means, [*by, "bowler"], "left"))
    return j.select(*by, "bowler", "total_matches", "total_overs", "total_wickets",
                    "first_innings_economy_diff", "second_innings_over_impact",
                    F.col("economy_impact").alias("combined_economy_impact"), "avg_wicket_quality",
                    *splits, "wicket_impact_per_over", "z_economy", "z_wicket",
                    F.col("combined_z_score").alias("total_impact_score"))


@dataclass
class Ratings:
    """Every rating table over one set of inputs, built lazily and shared.

    ``deliveries`` is the feed (raw or already enriched); when it already has
    ``pitch_surface_type``, ``venues`` may be None.  The over-level facts and the
    qualified set are written once to the session's checkpoint folder, so that
    every metric reads them instead of rescanning the feed, and lineage stays
    short if an executor is lost.
    """

    deliveries: DataFrame
    batters: DataFrame
    venues: DataFrame | None
    rules: Rules = DEFAULT_RULES
    by: tuple = field(default_factory=tuple)

    @classmethod
    def from_parts(cls, facts: DataFrame, first_innings_economy: DataFrame | None, wicket_values: DataFrame,
                   batters: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> "Ratings":
        """Ratings over stored per-match parts instead of the raw feed: the over
        facts, the first-innings economy rows (if they are wanted) and the valued dismissals."""
        r = cls(facts, batters, None, rules, by)
        r.__dict__.update(facts=facts, first_innings_economy=first_innings_economy,
                          wicket_values=wicket_values)
        return r

    def publish(self, store, names, parallel: int = 4) -> dict:
        """Publish tables in dependency order; each later table reads the
        published Parquet of the tables it depends on instead of recomputing
        them.  Tables whose inputs are all published are written together, up
        to ``parallel`` Spark jobs at a time, so small tables share the
        cluster instead of waiting in line."""
        wanted = list(names)
        # The shared stages are built (and written) once, before any concurrent job.
        self.chase = self.chase_overs.dropna(subset=[*self.by, "match_id", "over_num"])
        self.store_once("totals")
        out = {}
        self._stored.update(wanted)
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            while wanted:
                ready = [n for n in wanted if not (set(PUBLISH_DEPENDS.get(n, ())) & set(wanted))]
                if not ready:
                    raise ValueError(f"circular table dependencies among {wanted}")
                frames = {n: getattr(self, n) for n in ready}
                done = dict(zip(ready, pool.map(lambda n: store.publish(frames[n], n), ready)))
                for n in ready:
                    out[n] = self.__dict__[n] = done[n]
                wanted = [n for n in wanted if n not in done]
        return out

    @cached_property
    def _stored(self) -> set:
        """Names of the tables that are read from storage already."""
        return set()

    def store_once(self, *names: str) -> None:
        """Write the named per-bowler tables, so that several later tables read them instead of recomputing them."""
        for name in names:
            if name not in self._stored:
                self.__dict__[name] = materialize(getattr(self, name), name.replace("_", "-"))
                self._stored.add(name)

    def with_rules(self, rules: Rules) -> "Ratings":
        """The same inputs rated under other rules.

        The surface tagging and the over-level facts do not depend on the cap,
        the minimum overs or the unknown wicket value, so they are shared when
        only those differ.
        """
        other = replace(self, rules=rules)
        same_grain = (rules.total_overs, rules.credited_kinds, rules.phases) == \
            (self.rules.total_overs, self.rules.credited_kinds, self.rules.phases)
        if same_grain:
            other.__dict__["tagged"] = self.tagged
            other.__dict__["facts"] = self.facts
        return other

    @cached_property
    def tagged(self) -> DataFrame:
        if "pitch_surface_type" in self.deliveries.columns:
            return self.deliveries
        return with_surface(self.deliveries, self.venues)

    @cached_property
    def facts(self) -> DataFrame:
        facts = over_facts(self.tagged, self.rules, self.by)
        return materialize(facts, "over-facts")

    @cached_property
    def chase(self) -> DataFrame:
        return bowler_chase(self.facts, self.rules, self.by)

    @cached_property
    def chase_overs(self) -> DataFrame:
        """``chase`` with its unplaced rows, stored for the deliveries that look up their match state in it."""
        return materialize(bowler_chase(self.facts, self.rules, self.by, unplaced=True), "chase")

    @cached_property
    def totals(self) -> DataFrame:
        return economy.bowler_totals(self.facts, self.by)

    @cached_property
    def first_innings_economy(self) -> DataFrame:
        return economy.first_innings_economy(self.deliveries, self.rules, self.by)

    @cached_property
    def first_innings_leaderboard(self) -> DataFrame:
        return economy.first_innings_leaderboard(self.first_innings_economy, self.by)

    @cached_property
    def second_innings_economy(self) -> DataFrame:
        return economy.second_innings_economy(self.chase, self.by)

    @cached_property
    def phase_impact(self) -> DataFrame:
        return economy.phase_impact(self.facts, self.chase, self.rules, self.by)

    @cached_property
    def pitch_phase_impact(self) -> DataFrame:
        return economy.pitch_phase_impact(self.facts, self.chase, self.rules, self.by)

    @cached_property
    def wicket_values(self) -> DataFrame:
        return wickets.wicket_values(self.deliveries, self.batters, self.rules, self.by)

    @cached_property
    def wicket_summary(self) -> DataFrame:
        return wickets.wicket_summary(self.wicket_values, self.totals, self.by)

    @cached_property
    def overall_impact(self) -> DataFrame:
        return economy.overall_impact(self.phase_impact, self.rules, self.by)

    @cached_property
    def zscore_ranking(self) -> DataFrame:
        return zscore_ranking(self.overall_impact, self.wicket_summary, self.totals, self.by)

    @cached_property
    def master_summary(self) -> DataFrame:
        self.store_once("phase_impact", "wicket_summary")
        return master_summary(self.zscore_ranking, self.wicket_summary, self.phase_impact, self.by)


# Rule settings of the default sensitivity sweep: (set_id, min_overs, rate_cap, unknown_value).
SWEEP_SETS = ((1, 15, 36, 10.0), (2, 10, 36, 10.0), (3, 15, 30, 10.0), (4, 15, 36, 0.0))


def parameter_sweep(ratings: Ratings, sets=SWEEP_SETS) -> DataFrame:
    """zscore_ranking under each rule setting, tagged with its set_id, in one table.

    Phase impact depends on the cap alone and the wicket summary on the unknown
    value alone, so each is computed once per distinct value.
    """
    parts, phases, wicket_tables = [], {}, {}
    ratings.store_once("totals")
    for set_id, min_overs, cap, unknown in sets:
        r = ratings.with_rules(replace(ratings.rules, min_overs=min_overs, rate_cap=cap, unknown_wicket_value=unknown))
        r.totals = ratings.totals
        for name, key, known in (("phase_impact", cap, phases), ("wicket_summary", unknown, wicket_tables)):
            if key in known:
                r.__dict__[name] = known[key]
            else:
                r.store_once(name)
                known[key] = getattr(r, name)
        parts.append(r.zscore_ranking.select(F.lit(set_id).cast("int").alias("set_id"), *ZSCORE_COLUMNS))
    return reduce(DataFrame.unionByName, parts)
