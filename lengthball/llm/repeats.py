"""Removal of long passages that occur anywhere else in the corpus, by suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts at
another place, in the same document or another.  One suffix array over all
texts would need one machine, so the strings are dealt out by content first:

1. Every string of ``LENGTH`` bytes has an anchor, the run of ``ANCHOR`` bytes
   in it with the smallest hash (the first of equals).  Equal strings have equal
   anchors.  Neighbouring strings mostly share theirs, so a document gives one
   *stretch* for about every 180 bytes: all strings with one anchor.
2. Stretches are counted by anchor and content.  An anchor that occurs once has
   no repeats.  A stretch that occurs whole at another place is repeated whole.
3. The other stretches of an anchor, with one of each repeated kind, are
   compared by a suffix array: a string is repeated if it begins a suffix next
   to one that begins alike.  Anchors with more than ``GROUP`` different
   stretches, which can hold any share of the corpus, count the strings' hashes
   instead, which Spark spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.llm.suffixes import suffix_array
from lengthball.sources.tables import materialize

LENGTH, ANCHOR = 400, 32
#: Different stretches of an anchor that one suffix array compares.
GROUP = 256
#: Strings counted together.
RUN = 16
#: Bytes of text hashed at once: bounds memory for very long texts.
BLOCK = 1 << 20

_PLACE_BITS = np.uint64(22)
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for every place of a block."""
    n = BLOCK + LENGTH + 1
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, x)))) for x in (_BASE, inverse))


class Hashes:
    """Hashes of any range of a block of bytes, each in constant time."""

    def __init__(self, block: np.ndarray):
        up, self.down = _powers()
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[block] * up[:len(block)])))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * _MIX
        return x ^ (x >> np.uint64(29))


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, content, start, end) arrays: hashes of each stretch's anchor and bytes, and its first and last string."""
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - LENGTH + 1, BLOCK):
        block = data[begin:begin + BLOCK + LENGTH - 1]
        hashes = Hashes(block)
        runs = np.arange(len(block) - ANCHOR + 1)
        # the hash above the place, so that the smallest is also the first of equals
        low = (hashes.of(runs, runs + ANCHOR) >> _PLACE_BITS << _PLACE_BITS) | runs.astype(np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        place = (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        start = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
        end = np.concatenate((start[1:], [len(place)])) - 1
        yield (hashes.of(place[start], place[start] + ANCHOR).view(np.int64),
               hashes.of(start, end + LENGTH).view(np.int64), start + begin, end + begin)


def _encode(text) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def find_stretches(docs: DataFrame) -> DataFrame:
    """(id, anchor, content, start, end) of every stretch in ``docs`` (id, text)."""
    names = ("anchor", "content", "start", "end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i.as_py(), s) for i, t in zip(*batch.columns) for s in stretches(_encode(t))]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([i for i, _ in found], [len(s[0]) for _, s in found]), pa.int64()),
                     *(pa.array(np.concatenate([s[k] for _, s in found]), pa.int64()) for k in range(4))], names=["id", *names])

    return docs.select("id", "text").mapInArrow(run, "id long, " + ", ".join(f"{c} long" for c in names))


def _shared(parts: list[bytes]) -> list[int]:
    """For each part, how many of its first bytes another part begins with too."""
    order, longest = sorted(range(len(parts)), key=parts.__getitem__), [0] * len(parts)
    for a, b in zip(order, order[1:]):
        x, y = parts[a], parts[b]
        low, high = 0, min(len(x), len(y))
        while low < high:  # the longest common start lies between the two
            middle = (low + high + 1) // 2
            low, high = (middle, high) if x[:middle] == y[:middle] else (low, middle - 1)
        longest[a], longest[b] = max(longest[a], low), max(longest[b], low)
    return longest


def repeated_strings(texts: list[bytes], anchors: list[int]) -> list[tuple[int, int] | None]:
    """For each different stretch, its first and last string that occur at another place too.

    ``anchors`` has the place of the common anchor in each.  What lies between
    the two is covered by them, as a stretch's strings all overlap.  Bytes that
    no other stretch continues with are cut first.  Bytes that every remaining
    string contains become one symbol, so a suffix array sorts only what sets the
    stretches apart.
    """
    after = _shared([t[a:] for t, a in zip(texts, anchors)])
    ahead = _shared([t[:a][::-1] for t, a in zip(texts, anchors)])
    out: list[tuple[int, int] | None] = [None] * len(texts)
    alike: dict[tuple[bytes, int], list[int]] = {}
    for k, (text, at) in enumerate(zip(texts, anchors)):
        if ahead[k] + after[k] >= LENGTH:
            alike.setdefault((text[at - ahead[k]:at + after[k]], ahead[k]), []).append(k)
    for same in (s for s in alike.values() if len(s) > 1):
        for k in same:
            out[k] = (anchors[k] - ahead[k], anchors[k] + after[k] - LENGTH)
    if len(alike) < 2 or all(len(s) > 1 for s in alike.values()):
        return out

    # every string holds the bytes from `low` to `high`, counted from the anchor
    low = max(len(text) - at for text, at in alike) - LENGTH
    high = LENGTH - max(at for _, at in alike)
    width = LENGTH - (high - low) + 1
    cores: dict[bytes, int] = {}
    symbols: list[int] = []
    begins: list[int] = []
    for text, at in alike:
        begins.append(len(symbols))
        core = cores.setdefault(text[at + low:at + high], 257 + len(cores))
        symbols += [*(b + 1 for b in text[:at + low]), core, *(b + 1 for b in text[at + high:]), 0]
    repeated = np.zeros(len(symbols) + 1, bool)
    order = suffix_array(symbols)
    for a, b in zip(order, order[1:]):
        if symbols[a] == symbols[b] and (x := symbols[a:a + width]) == symbols[b:b + width] and 0 not in x:
            repeated[a] = repeated[b] = True
    for begin, ((text, at), same) in zip(begins, alike.items()):
        found = np.flatnonzero(repeated[begin:begin + len(text) - LENGTH + 1])
        if len(same) == 1 and len(found):
            out[same[0]] = tuple(anchors[same[0]] - at + int(x) for x in (found[0], found[-1]))
    return out


def compare_stretches(group: pa.Table) -> pa.Table:
    """(id, start, end) of the bytes of one anchor's stretches that are repeated."""
    ids, starts, places = (group[c].to_pylist() for c in ("id", "start", "place"))
    found = repeated_strings(group["bytes"].to_pylist(), places)
    spans = [(i, start + a, start + b + LENGTH) for i, start, (a, b) in
             ((i, s, f) for i, s, f in zip(ids, starts, found) if f)]
    return pa.table([pa.array([s[k] for s in spans], pa.int64()) for k in range(3)], names=["id", "start", "end"])


def settle(found: DataFrame, shared: str, content: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Splits rows whose ``content`` occurs again from those that need a closer look.

    ``shared`` hashes bytes that every string of a row contains.  Returns the
    repeated rows, and of each value of ``shared`` that has a row without an equal
    and another to compare it with, one row of every kind (with the number of
    ``kinds``).  Joins are on keys made anew on both sides, so that Spark can split
    what one passage brings together.
    """
    others = [c for c in found.columns if c not in (shared, content)]
    kinds = materialize(found.groupBy(shared, content).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*others)).alias("one")), label)
    again = kinds.where("n > 1").select(F.bitwise_not(content).alias("key"))
    mixed = (kinds.groupBy(shared).agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 AND least = 1").select(F.bitwise_not(shared).alias("key"), "kinds"))
    return (found.withColumn("key", F.bitwise_not(content)).join(again, "key", "left_semi").select(*others),
            kinds.withColumn("key", F.bitwise_not(shared)).join(mixed, "key").select(shared, "kinds", "one.*"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, start, end) byte ranges that cover every repeated string in ``docs`` (id, text); ranges may overlap."""
    found = materialize(find_stretches(docs), "stretches")
    whole, partly = settle(found, "anchor", "content", "stretch-kinds")
    whole = whole.select("id", "start", (F.col("end") + LENGTH).alias("end"))
    partly = (partly.groupBy(F.col("id").alias("wanted_id"))
              .agg(F.collect_list(F.struct("anchor", "kinds", "start", "end")).alias("wanted")))
    names = ("anchor", "kinds", "start", "place", "bytes", "strings", "runs")
    run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("first", "last", "all", "common")]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text, wanted in zip(*batch.columns):
                data = _encode(text)
                for w in wanted.as_py():
                    part = data[w["start"]:w["end"] + LENGTH]
                    few, place = w["kinds"] <= GROUP, anchor_place(part)
                    rows.append((i.as_py(), w["anchor"], w["kinds"], w["start"], place,
                                 *((part, None, None) if few else (None, *string_hashes(part, place)))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), run_type))],
                names=["id", *names])

    contexts = (docs.join(partly, F.col("id") == F.col("wanted_id")).select("id", "text", "wanted")
                .mapInArrow(read, "id long, anchor long, kinds long, start long, place long, bytes binary, "
                                   "strings array<long>, runs array<struct<first: long, last: long, all: long, common: long>>"))
    contexts = materialize(contexts, "stretch-bytes")
    few = (contexts.where(F.col("kinds") <= GROUP).select("anchor", "id", "start", "place", "bytes")
           .groupBy("anchor").applyInArrow(compare_stretches, "id long, start long, end long"))

    many = contexts.where(F.col("kinds") > GROUP)
    runs = materialize(many.select("id", "start", F.explode("runs").alias("run")).select("id", "start", "run.*"), "runs")
    alike, mixed = settle(runs, "common", "all", "run-kinds")
    positions = F.flatten(F.transform("open", lambda r: F.sequence(r.first, r["last"])))
    singly = (many.join(mixed.groupBy(F.col("id").alias("of_id"), F.col("start").alias("of_start"))
                        .agg(F.collect_list(F.struct("first", "last")).alias("open")),
                        (F.col("id") == F.col("of_id")) & (F.col("start") == F.col("of_start")))
              .select("id", "start", F.explode(F.transform(positions, lambda p: F.struct(
                  p.alias("first"), F.get("strings", p.cast("int")).alias("string")))).alias("s"))
              .select("id", "start", "s.first", F.bitwise_not("s.string").alias("string")))
    common = singly.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.bitwise_not("string").alias("again"))
    equal = singly.join(common, F.bitwise_not("string") == F.col("again"), "left_semi")
    counted = (alike.union(equal.select("id", "start", "first", F.col("first").alias("last")))
               .groupBy("id", "start").agg(F.min("first").alias("first"), F.max("last").alias("last"))
               .select("id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("end")))
    return whole.union(few).union(counted)


def anchor_place(part: bytes) -> int:
    """Where the anchor lies that all strings of a stretch share."""
    data = np.frombuffer(part, np.uint8)
    runs = np.arange(LENGTH - ANCHOR + 1)
    return int(np.argmin(Hashes(data).of(runs, runs + ANCHOR) >> _PLACE_BITS))


def string_hashes(part: bytes, place: int) -> tuple[np.ndarray, list[dict]]:
    """A hash of every string in a stretch, and its runs of strings.

    ``all`` hashes the bytes of the strings together.  ``common`` hashes those
    that every string at such a distance from the anchor contains, so it is the
    same for a run that the stretch cuts short.
    """
    hashes, starts = Hashes(np.frombuffer(part, np.uint8)), np.arange(len(part) - LENGTH + 1)
    number = (place - starts) // RUN
    edges = np.flatnonzero(np.diff(number)) + 1
    first, last = np.concatenate(([0], edges)), np.concatenate((edges, [len(starts)])) - 1
    full = place - number[first] * RUN  # where the last string of a whole run starts
    found = {"first": first, "last": last, "all": hashes.of(first, last + LENGTH).view(np.int64),
             "common": hashes.of(full, full - RUN + 1 + LENGTH).view(np.int64)}
    return hashes.of(starts, starts + LENGTH).view(np.int64), [
        dict(zip(found, map(int, row))) for row in zip(*found.values())]


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of strings that occur elsewhere.

    Needs doc_id and text.  Returns for every row doc_id, ``n_bytes`` of the
    text, ``removed`` (the maximal byte ranges cut) and ``kept`` (the bytes left,
    as binary, since a cut may fall inside a character).  Null and short texts
    keep what they have.  Rows that repeat a text are copies of each other, also
    under one doc_id, and lose it all if it is long enough.
    """
    source = docs.select(F.xxhash64("doc_id", "text").alias("id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = (repeated_spans(source).groupBy(F.col("id").alias("cut_id"))
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                data, removed = _encode(text), merge_spans(found.as_py() or [])
                edges = [0, *(x for span in removed for x in span), len(data)]
                rows.append((doc_id.as_py(), len(data), [{"start": a, "end": b} for a, b in removed],
                             b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=["doc_id", "n_bytes", "removed", "kept"])

    return (source.join(spans, F.col("id") == F.col("cut_id"), "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))


def digests(removed: DataFrame) -> DataFrame:
    """Sizes and a digest of what is left, from the result of :func:`remove_repeats`."""
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, s: sum_ + s.end - s.start)
    return removed.select("doc_id", "n_bytes", total.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
