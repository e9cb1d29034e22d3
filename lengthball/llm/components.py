"""Connected components of a graph given as an edge table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.sources.tables import materialize


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(u, v, low): every pair with the smallest v of its u, or u itself if that is smaller.

    The minima join on a key computed anew, so both sides of the join are
    shuffled for it and Spark can split the rows of a node with very many
    neighbours over several tasks.
    """
    low = pairs.groupBy("u").agg(F.min("v").alias("low")).select(F.bitwise_not("u").alias("key"), F.least("u", "low").alias("low"))
    return pairs.withColumn("key", F.bitwise_not("u")).join(low, "key").select("u", "v", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), the component being its smallest node.

    Every round turns the neighbours of a node towards the smallest of them:
    first the larger ones, then the smaller.  The edges end as stars around each
    component's smallest node, after a number of rounds that grows with the
    logarithm of the component's size.  Loops and repeated edges do no harm.
    """
    current = materialize(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _to_smallest(large)
        current = materialize(small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                              .union(small.select("u", F.col("low").alias("v"))).where("u != v").distinct(), "edges")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
