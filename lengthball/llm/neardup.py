"""MinHash near-dedup through an inverted join of signature coordinates.

A document's signature has ``COORDINATES`` minima over its set of word shingles,
each under another hash.  Two documents agree in a coordinate with a probability
equal to their sets' similarity, so pairs at 0.8 agree in 38 of 48 on average
and in fewer than ``MIN_MATCHES`` once in hundreds of thousands of pairs.

1. Documents with equal sets form a class, and one of them stands for it.
2. Classes are posted under every (coordinate, value).  A pair with at least
   ``MIN_MATCHES`` in common must share one of the ``COORDINATES - MIN_MATCHES
   + 1`` rarest postings of either, so only these are merged and the long lists
   of common passages are skipped, except by documents made of little else.
3. Classes that meet in such a posting, directly or in a chain, form a family.
   Families are cut into chunks of bounded size, and each pair of chunks is one
   task group.  It counts collisions by merging its members' rarest postings and
   probes the long ones only for those met there.  Pairs with ``MIN_MATCHES`` or
   more are confirmed on the full shingle sets.  A group returns a spanning forest
   of its links rather than all pairs.
4. Connected components of the links give the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.llm.components import connected_components
from lengthball.sources.tables import materialize

COORDINATES, MIN_MATCHES = 48, 24
#: Of this many postings, documents with MIN_MATCHES in common share at least one.
PREFIX = COORDINATES - MIN_MATCHES + 1
#: Members of a family, and shingles of theirs, in a chunk; a task group compares two chunks.
CHUNK, CHUNK_SHINGLES = 512, 1 << 21
#: Shingles hashed at once: bounds memory for very long texts.
BLOCK = 1 << 15

_ODD = np.random.default_rng(11).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = np.random.default_rng(12).integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, A-Z in lower case.

    A shorter text is one run; a text without a word has none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(each))
    run = np.full(len(each) - width + 1, width, np.uint64)
    for k in range(width):
        run = _mix(run + each[k:len(each) - width + 1 + k])
    return np.unique(run)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One key for each coordinate and its minimum over ``hashes``."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), BLOCK):
        low = np.minimum(low, (hashes[start:start + BLOCK, None] * _ODD + _ADD).min(axis=0))
    return _mix(low ^ _ADD)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, ``same`` (a digest of the shingle set) and the signature of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words) for t in batch.column(1)]
            keys = [signature(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "same", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, same binary, signature array<long>")


def families(classes: DataFrame) -> DataFrame:
    """(node, component) of classes (doc_id, signature) that share one of their rarest postings."""
    posted = classes.select("doc_id", F.explode("signature").alias("posting"))
    # keyed anew on both sides, so that the documents of a common posting can be split over tasks
    again = lambda column: F.bitwise_not(column).alias("key")
    shared = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(again("posting"), "n")
    rare = (posted.select("doc_id", "posting", again("posting")).join(shared, "key")
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "posting"))).alias("postings"))
            .where(F.size("postings") >= MIN_MATCHES)
            # postings of one document only are the rarest of all and have taken their share of the prefix
            .select("doc_id", F.explode(F.slice("postings", 1, F.size("postings") - (COORDINATES - PREFIX))).alias("p"))
            .select("doc_id", F.col("p.posting").alias("posting")))
    rare = materialize(rare, "postings")
    first = rare.groupBy("posting").agg(F.min("doc_id").alias("first")).select(again("posting"), "first")
    return connected_components(rare.select("doc_id", again("posting")).join(first, "key")
                                .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


class Postings:
    """Which members of a group hold each value of each signature coordinate."""

    def __init__(self, signatures: np.ndarray):
        _, number = np.unique(signatures, return_inverse=True)
        self.number = number.reshape(signatures.shape)
        self.length = np.bincount(number.ravel())
        self.end = np.cumsum(self.length)
        self.members = np.argsort(number.ravel(), kind="stable") // COORDINATES

    def collide(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """Members where ``wanted`` is true that share ``MIN_MATCHES`` postings or more with member ``i``."""
        own = self.number[i]
        rarest_first = np.argsort(self.length[own], kind="stable")
        merged = np.concatenate([self.members[self.end[p] - self.length[p]:self.end[p]] for p in own[rarest_first[:PREFIX]]])
        shared = np.bincount(merged, minlength=len(wanted))
        met = np.flatnonzero(wanted & (shared > 0))
        long = rarest_first[PREFIX:]
        return met[shared[met] + np.count_nonzero(self.number[met[:, None], long] == own[long], axis=1) >= MIN_MATCHES]


def forest(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the same documents as all links between them do.

    Only pairs whose signatures collide often enough, and that no earlier links
    join, are compared on their sets.
    """
    sizes = np.array([len(s) for s in sets])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(number, kind="stable")
    start = np.concatenate(([0], np.cumsum(np.bincount(number))))
    holders, ends = np.repeat(np.arange(len(sets)), sizes)[order], np.cumsum(sizes)
    group, links, postings = np.arange(len(sets)), [], Postings(signatures)
    for i in range(len(sets)):
        close = postings.collide(i, group != group[i])
        if not len(close):
            continue
        own = number[ends[i] - sizes[i]:ends[i]]
        common = np.zeros(len(sets), np.int64)
        for some in np.array_split(own, len(own) // BLOCK + 1):
            counts = start[some + 1] - start[some]
            at = np.repeat(start[some] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            common += np.bincount(holders[at], minlength=len(sets))
        for j in close[100 * common[close] >= percent * (sizes[close] + sizes[i] - common[close])]:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def links(docs: DataFrame, classes: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) between documents of a family (node, component), confirmed on their full shingle sets."""
    again = F.bitwise_not("component").alias("key")
    known = members.join(classes.select(F.col("doc_id").alias("node"), "n_shingles", "signature"), "node")
    chunks = F.ceil(F.greatest(F.count(F.lit(1)) / CHUNK, F.sum("n_shingles") / CHUNK_SHINGLES)).cast("int")
    sizes = known.groupBy(F.col("component").alias("family")).agg(chunks.alias("chunks"))
    dealt = (known.select("node", "signature", again)
             .join(sizes.select("family", F.bitwise_not("family").alias("key"), "chunks"), "key")
             .select("node", "family", "chunks", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int").alias("chunk"), "signature"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words).tobytes() for t in batch.column(5)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sets, pa.large_binary()).cast(pa.binary())],
                                             names=["node", "family", "chunks", "chunk", "signature", "shingles"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(dealt, F.col("id") == F.col("node"))
    sets = (texts.select("node", "family", "chunks", "chunk", "signature", "text")
            .mapInArrow(read, "node long, family long, chunks int, chunk int, signature array<long>, shingles binary"))
    # every two chunks of a family meet once; a family of one chunk is a single group
    other = F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: k != F.col("chunk"))))
    pairs = sets.select("*", other.alias("other")).select(
        "node", "family", "signature", "shingles", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))

    def confirm(group: pa.Table) -> pa.Table:
        found = forest(group["node"].to_numpy(), [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]],
                       np.stack(group["signature"].to_numpy()), percent)
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return pairs.groupBy("family", "low", "high").applyInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets at least ``percent`` % alike.

    Needs doc_id (unique) and text.  Returns for every document doc_id,
    n_shingles, ``component_id`` (the smallest doc_id it is linked with, directly
    or through others, or its own) and ``kept`` (true for that smallest one).
    Null and wordless texts are linked with nothing.  Rows with a null doc_id are
    left out; rows that repeat a doc_id are copies or links of one document.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    sketches = materialize(sketch(docs, words), "sketches")
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("same").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")).select("same", "first.*")
    classes = materialize(classes, "classes")
    found = connected_components(links(docs, classes, families(classes), words, percent))
    of_class = (classes.select(F.col("same").alias("of"), "doc_id")
                .join(found, F.col("doc_id") == F.col("node"), "left")
                .select("of", F.coalesce("component", "doc_id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
            .join(of_class, F.col("same") == F.col("of"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
