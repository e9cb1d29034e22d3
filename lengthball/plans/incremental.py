"""Keeping the published ratings current as feed batches arrive.

What single matches add up to (over facts, first-innings economy, valued
dismissals) is kept in ``MatchTables``, so a batch has only the matches around it
worked out anew.  The league-wide tables (phase impact, rankings, z-scores) are then
rebuilt from these parts, which are a small fraction of the feed.  The enriched
feed is as large as the feed itself, so it is written only where it is published: the
stored rows look up their match state in the chases that the ratings are built from.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.operators.lookup import with_surface
from lengthball.plans import economy, wickets
from lengthball.plans.enrich import enrich_deliveries, over_facts
from lengthball.plans.ranking import Ratings
from lengthball.sources.matches import FEWEST, MatchTables
from lengthball.sources.tables import TableStore

# The nine rating tables published after every refresh.
PUBLISHED = ("first_innings_economy", "second_innings_economy", "phase_impact", "wicket_values",
             "wicket_summary", "overall_impact", "zscore_ranking", "master_summary", "pitch_phase_impact")


def rating_parts(root: str, batters: DataFrame, venues: DataFrame, parts: int = FEWEST, rules: Rules = DEFAULT_RULES) -> MatchTables:
    """The parts of the ratings that follow from single matches, kept under ``root``."""
    return MatchTables(root, {
        "facts": lambda rows: over_facts(with_surface(rows, venues), rules),
        "first_innings": lambda rows: economy.first_innings_economy(rows, rules),
        "wicket_values": lambda rows: wickets.wicket_values(rows, batters, rules),
    }, parts)


def publish_parts(parts: MatchTables, batters: DataFrame, venues: DataFrame, store: TableStore, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publishes the enriched feed and the rating tables from the stored parts; returns the master summary."""
    spark = batters.sparkSession
    table = lambda name: parts.table(spark, name)
    r = Ratings.from_parts(table("facts"), table("first_innings"), table("wicket_values"), batters, rules)
    enriched = enrich_deliveries(parts.rows(spark), venues, rules, r.chase_overs)
    # The many small steps of the ratings run beside the one long write.
    with ThreadPoolExecutor(max_workers=1) as beside:
        written = beside.submit(store.publish, enriched, "enriched_deliveries")
        summary = r.publish(store, PUBLISHED)["master_summary"]
        written.result()
    return summary
