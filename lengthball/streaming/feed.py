"""Streaming jobs over the ball-by-ball feed.

Every job reads the feed with ``readStream`` and adds each micro-batch to
``MatchTables`` inside ``foreachBatch``, under the micro-batch's id.  After a
restart Spark replays the last unfinished micro-batch from its checkpoint, and
adding it again changes nothing.  No row is dropped for lateness: there is no
watermark, because a late row simply has its match worked out anew.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.operators.lookup import with_surface
from lengthball.plans import audits, economy
from lengthball.plans.clean import clean_table, upsert
from lengthball.plans.collapses import collapses
from lengthball.plans.enrich import bowler_chase, enrich_deliveries, over_facts
from lengthball.sources.matches import FEWEST, MatchTables
from lengthball.sources.schemas import DELIVERIES
from lengthball.sources.tables import TableStore


def feed_stream(spark: SparkSession, path: str, max_bytes: int = 64 << 30) -> DataFrame:
    """The feed as a stream of Parquet files, bound to the declared schema.

    ``path`` is a folder of feed files or one file; for a file, its folder is
    watched for that file name.  A micro-batch takes files up to ``max_bytes``, one at least.
    """
    reader = spark.readStream.schema(DELIVERIES).option("maxBytesPerTrigger", max_bytes)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def follow(stream: DataFrame, tables: MatchTables, then: Callable[[], object] | None = None) -> None:
    """Adds everything available to ``tables``, batch by batch, then stops; ``then`` runs after every batch.

    Progress is kept beside the tables, so the next call goes on from there.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.add(batch, f"stream-{batch_id}")
        if then:
            then()

    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{tables.root.rstrip('/')}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _follow_one(stream: DataFrame, root: str, parts: int, name: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    tables = MatchTables(root, {name: derive}, parts)
    follow(stream, tables)
    return tables.table(stream.sparkSession, name)


def stream_upsert(stream: DataFrame, root: str, parts: int = FEWEST) -> DataFrame:
    """Keep the latest version of every delivery."""
    tables = clean_table(root, parts)
    follow(stream, tables)
    return tables.table(stream.sparkSession, "deliveries")


def stream_scorecard(stream: DataFrame, root: str, parts: int = FEWEST) -> DataFrame:
    """Keep the scorecard of every match."""
    return _follow_one(stream, root, parts, "match_scorecard", audits.match_scorecard)


def stream_enrich(stream: DataFrame, venues: DataFrame, root: str, parts: int = FEWEST, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the enriched deliveries; a late row revises all of its match."""
    return _follow_one(stream, root, parts, "enriched_deliveries", lambda rows: enrich_deliveries(rows, venues, rules))


def stream_collapse_alerts(stream: DataFrame, root: str, parts: int = FEWEST) -> DataFrame:
    """Keep one alert for each time a batting side lost three wickets in quick succession."""
    return _follow_one(stream, root, parts, "collapse_alerts", lambda rows: collapses(upsert(rows)))


def stream_phase_impact(stream: DataFrame, venues: DataFrame, root: str, parts: int = FEWEST, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the over facts per match, and publish phase impact from them after each micro-batch.

    Chase state is worked out from the stored facts, so a late row of an early
    over revises runs needed for every later over of its chase.
    """
    spark, published = stream.sparkSession, TableStore(f"{root.rstrip('/')}/published")
    tables = MatchTables(root, {"facts": lambda rows: over_facts(with_surface(rows, venues), rules)}, parts)

    def publish() -> DataFrame:
        facts = tables.table(spark, "facts")
        return published.publish(economy.phase_impact(facts, bowler_chase(facts, rules), rules), "phase_impact")

    follow(stream, tables, publish)
    return published.read(spark, "phase_impact") if published.exists(spark, "phase_impact") else publish()
