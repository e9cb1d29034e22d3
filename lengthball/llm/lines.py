"""Cross-site line dedup: boilerplate is what many sites repeat line by line.

The spread of a line is the number of different sites that carry it.  A
HyperLogLog sketch of the sites is built per line hash, in every task first and
then merged, so a line on a third of all pages costs each task one sketch.
Only lines whose estimate is near the threshold are looked up again for an exact
distinct count.  Of a line at or above the threshold the first occurrence stays
and the others go.  The lines found are stored, so that Spark knows their size:
it broadcasts few of them to the texts and splits a common line over tasks when
there are many.
Different authors write the same short line by chance, hardly ever the same long
one, so a long line needs fewer sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lengthball.sources.tables import materialize

#: Sites that must carry a line before it counts as boilerplate.
MIN_SITES = 10
#: Characters of a long line, and the sites that are enough for one.
LONG_LINE, FEW_SITES = 30, 5
#: log2 of the sketch's registers, and the relative distance from the threshold that is counted exactly:
#: over four standard errors (0.83 / sqrt(2 ** LG_K)).
LG_K, NEAR = 10, 0.12


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """A line's identity: its text without spaces around it, hashed, odd for a long line; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    is_long = (F.length(bare) >= LONG_LINE).cast("long")
    return F.when(bare != "", F.xxhash64(bare).bitwiseAND(F.lit(-2)).bitwiseOR(is_long))


def occurrences(docs: DataFrame) -> DataFrame:
    """(line, site, doc_id, pos) for each line that isn't blank."""
    return (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.col("source").alias("site"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
            .withColumn("line", _key(F.col("line")))
            .where(F.col("line").isNotNull()))


def boilerplate(found: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, first) for each line on ``min_sites`` sites or more; ``first`` is its first (doc_id, pos).

    ``FEW_SITES`` are enough for a long line.
    """
    needed = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, min(FEW_SITES, min_sites)).otherwise(min_sites)
    site = F.coalesce("site", F.lit(""))
    spread = (found.groupBy("line")
              .agg(F.hll_sketch_agg(site, LG_K).alias("sketch"), F.min(F.struct("doc_id", "pos")).alias("first"))
              .select("line", "first", F.hll_sketch_estimate("sketch").alias("sites")))
    likely = materialize(spread.where(F.col("sites") >= needed * (1 - NEAR) - 1), "likely-lines")
    is_sure = F.col("sites") > needed * (1 + NEAR)
    near = likely.where(~is_sure).select("line", "first")
    exact = (found.join(near, "line").groupBy("line").agg(F.count_distinct(site).alias("sites"), F.min("first").alias("first"))
             .where(F.col("sites") >= needed))
    return materialize(likely.where(is_sure).select("line", "first").union(exact.select("line", "first")), "boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``lines_removed``.

    Needs doc_id, source (the site) and text; other columns pass through,
    whatever their names; a ``lines_removed`` of the input is replaced.  Every
    row stays, also one left without text, and blank lines are never cut.  A null
    text stays null; a null source counts as one site; rows with a null doc_id
    are neither counted nor changed; rows that repeat a doc_id are cut alike.
    """
    own = ("doc_id", "source", "text")
    others = [c for c in docs.columns if c not in (*own, "lines_removed")]
    packed = docs.select(*own, *([F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")] if others else []))
    found = occurrences(packed)
    cut = (found.join(boilerplate(found, min_sites), "line")
           .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("pos") != F.col("first.pos")))
           .groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set("pos").alias("cut")))
    is_cut = F.map_from_arrays(F.col("cut"), F.col("cut"))
    kept = F.filter(_lines(F.col("text")), lambda line, pos: ~F.map_contains_key(is_cut, pos))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return (packed.join(cut, F.col("doc_id") == F.col("cut_id"), "left")
            .select(*[text if c == "text" else F.col(c) if c in own else F.col("others")[c].alias(c) for c in docs.columns if c != "lines_removed"],
                    F.coalesce(F.size("cut"), F.lit(0)).alias("lines_removed")))
