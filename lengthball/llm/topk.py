"""Exact top-k search by inner product, pruned by score bounds (MaxScore).

Each dimension is a query term whose posting list holds every row's value.  In
a shard, the product of a query value and the list's extremes bounds what the
term can add to a score.  The terms with the widest bounds are essential: their
lists are added up for all rows.  The remaining lists are probed only for rows
whose score so far plus the bounds left can still reach the k-th best.  The
winners of all shards are merged by a window per query.

Rows are spread over shards and queries over blocks, both of bounded size, and
each pair of the two is one task group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a shard and queries in a block, on average.
SHARD_ROWS, BLOCK_QUERIES = 8192, 2048
#: Lists probed between two prunings.
STEP = 8
# Up to here every sum of whole numbers is exact in a double.
_EXACT = float(1 << 53)
_LONG = (1 << 63) - 1025  # the largest long that a double holds


def quantise(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """(id, v) with ``floor(scale * x)`` for each component; vectors that are null, or hold a null or non-finite one, go."""
    v = F.col(vector_col)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row for each list, filled up with zeros."""
    rows = lists.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.repeat(np.arange(len(rows)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = rows.flatten()
    return out


def max_score(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the k best rows for ``query``, ties to the smaller id.

    ``postings`` has a row for each dimension; the row with the id ``own`` is left out.
    """
    high = np.maximum(postings.max(axis=1) * query, postings.min(axis=1) * query)
    low = np.minimum(postings.max(axis=1) * query, postings.min(axis=1) * query)
    order = np.argsort(low - high, kind="stable")
    left = np.concatenate((np.cumsum(high[order][::-1])[::-1], [0]))  # what the terms from here on can add
    rows = np.flatnonzero(ids != own)
    if not len(rows):
        return ids[:0], ids[:0]
    essential = order[:max(STEP, len(order) // 2)]
    score = (query[essential] @ postings[essential])[rows]
    if len(rows) > k:
        seed = rows[np.argpartition(-score, k)[:k]]
        bar = (query @ postings[:, seed]).min()  # k rows reach it, so no lower score can win
    else:
        bar = -np.inf
    for start in range(len(essential), len(order) + STEP, STEP):
        alive = score + left[min(start, len(order))] >= bar
        rows, score = rows[alive], score[alive]
        terms = order[start:start + STEP]
        if len(terms):
            score = score + query[terms] @ postings[np.ix_(terms, rows)]
    best = sorted(range(len(rows)), key=lambda n: (-score[n], ids[rows[n]]))[:k]
    return ids[rows[best]], score[best]


def search(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``rows`` for each of ``queries``; both have (id, v) as from :func:`quantise`.

    Returns query_id, rank, id and score.  A query never finds its own id; it
    gets fewer than k rows only where there are no more.  Vectors of unequal
    length compare as if the shorter ended in zeros.  A repeated id can be found
    once for each of its rows, but asks once, with the smallest of its vectors.
    Scores beyond the range of a long are held at its end.
    Without queries or rows the result is empty.
    """
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    n_rows, n_queries = rows.count(), queries.count()
    shards, blocks = max(1, math.ceil(n_rows / SHARD_ROWS)), max(1, math.ceil(n_queries / BLOCK_QUERIES))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("id", "v", spread(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("id", "v", spread(blocks).alias("block"), every(shards).alias("shard"))

    def run(found: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(found) and len(asked):
            width = max(_longest(found), _longest(asked), 1)
            ids, matrix, wanted = found["id"].to_numpy(), _matrix(found["v"], width), _matrix(asked["v"], width)
            reach = np.abs(matrix).astype(float).max(axis=0) @ np.abs(wanted).astype(float).max(axis=0)
            kind = np.float64 if reach < _EXACT else object  # whole numbers of any size
            postings = np.ascontiguousarray(matrix.T).astype(kind)
            for query, own in zip(wanted.astype(kind), asked["id"].to_pylist()):
                best, score = max_score(postings, ids, query, own, k)
                out.append((np.full(len(best), own), best, np.clip(score, -_LONG, _LONG).astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInArrow(run, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def _longest(table: pa.Table) -> int:
    """Components of the longest vector."""
    return int(np.diff(table["v"].combine_chunks().offsets.to_numpy()).max())
