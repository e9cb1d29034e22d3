"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  Identical conversations are
collapsed first: each distinct whole sequence is kept once, with its number of
conversations as its weight and the list of those that end there.  Sequences
that are proper prefixes of others are found by an anti-join; the rest are the
leaves.  The nodes are then sums over the prefixes of the weighted sequences, so
work grows with the distinct turns and not with the copies.

A sequence is known by its length and 128 bits: every turn is hashed with its
place, and the hashes of a prefix are combined by exclusive or, which a running
aggregate gives for all prefixes of a conversation in one pass.  Texts themselves
are not shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthball.sources.tables import materialize

NODE = ("depth", "k1", "k2")
#: log2 of the range of ids that are joined to one piece of a node's list of ends.
PIECE = 12


def prefixes(turns: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation but the empty one.

    Columns: conv_id, the node (depth, k1, k2), its parent's keys (up1, up2),
    ``chars``, the length of its last text, and whether it is the whole conversation.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit(1), role, text).alias("t2"), F.char_length(text).cast("long").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "t1", "t2")
    placed = hashed.withColumn("depth", F.row_number().over(in_order)).withColumn("last", F.lead("chars").over(in_order).isNull())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    own = placed.withColumn("h1", F.xxhash64("t1", "t2", "depth")).withColumn("h2", F.xxhash64("t2", "depth", "t1"))
    keyed = own.withColumn("k1", F.bit_xor("h1").over(so_far)).withColumn("k2", F.bit_xor("h2").over(so_far))
    return keyed.select("conv_id", F.col("depth").cast("long").alias("depth"), "k1", "k2",
                        F.col("k1").bitwiseXOR(F.col("h1")).alias("up1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("up2"),
                        "chars", "last")


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node (depth, k1, k2) the SHA-256 of its conv_ids, ascending and joined by commas.

    The ids are joined to pieces by ranges first, in all tasks.  The digest then
    takes in one piece after the other, so no list is ever held whole.
    """
    pieces = (ends.groupBy(*NODE, F.shiftright("conv_id", PIECE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _rows(done)
        yield _rows([(*node, digest.hexdigest())] if node else [])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          names=[*NODE, "ends_sha256"])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(run, "depth long, k1 long, k2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over all conversations of ``turns`` (conv_id, turn, role, text).

    Turns are in order of ``turn``, null first; those with the same number are in
    an order that depends on their content only.  A null role or text is empty.
    ``conversations`` (conv_id) may name conversations without turns: they end at
    the root, as depth 0.  Rows with a null conv_id are left out, other columns
    are ignored, repeated rows are turns of their own, and without conversations
    there is no node, not even a root.

    Columns: conv_id, the smallest of the node's conversations; depth;
    parent_conv_id, the parent's conv_id (null at the root); n_convs; n_children;
    n_leaves, the childless nodes below it or itself; saved_tokens, the characters
    that need not be stored or computed again in its subtree, itself included,
    when each node's last text is shared by its conversations; and ends_sha256, a
    digest of the ids of the conversations that end here.
    """
    found = materialize(prefixes(turns), "prefixes")
    root = [F.lit(0).cast("long").alias(c) for c in NODE]
    ends = found.where("last").select("conv_id", *NODE)
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.union(named.join(ends.select("conv_id"), "conv_id", "left_anti").select("conv_id", *root))
    ends = materialize(ends, "ends")

    # Each distinct sequence once: the smallest conversation stands for all.
    sequences = materialize(ends.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id")), "sequences")
    whole = sequences.select("conv_id", "weight", F.col("depth").alias("length"))
    none = F.lit(None).cast("long")
    paths = (found.join(whole, "conv_id").select("conv_id", "weight", "length", *NODE, "up1", "up2", "chars")
             .union(whole.select("conv_id", "weight", "length", *root, none, none, F.lit(0).cast("long"))))
    paths = materialize(paths, "paths")

    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, list(NODE), "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = (paths.join(leaves, "conv_id", "left").groupBy(*NODE)
             .agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
                  F.min("up1").alias("up1"), F.min("up2").alias("up2"), F.min("chars").alias("chars")))
    # A conversation owns the nodes whose smallest one it is: the lower end of its own path.  So what a subtree
    # saves is the sum over its sequences of what each owns there, and every node is counted once.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = materialize(nodes.withColumn("from_here", F.sum(saved).over(upwards))
                        .withColumn("owned", F.sum(saved).over(Window.partitionBy("conv_id"))), "nodes")
    owned = nodes.groupBy("conv_id").agg(F.max("owned").alias("owned"))
    below = paths.join(owned.where("owned > 0"), "conv_id").groupBy(*NODE).agg(F.sum("owned").alias("below"))

    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("k1"), F.col("up2").alias("k2"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "up1", "up2"], "left").join(children, list(NODE), "left").join(below, list(NODE), "left")
            .join(end_digests(ends), list(NODE), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("from_here") + F.coalesce("below", F.lit(0)) - F.col("owned")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
