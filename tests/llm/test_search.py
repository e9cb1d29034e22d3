"""Top-k search against scoring every pair; vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from lengthball.llm import topk


def brute(rows, queries, k):
    out = []
    for q, qv in queries:
        scored = sorted((-sum(a * b for a, b in zip(qv, v)), i) for i, v in rows if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def whole(v):
    return [math.floor(1024 * float(x)) for x in v]


def test_search_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(size=24).astype(np.float32).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[5][1]) for i in range(40)]  # ties
    vectors += [(500, [0.5]), (501, []), (502, [0.0] * 24), (503, [1e10] * 24)]
    odd = [(600, None), (601, [None] * 24), (602, [float("nan")] * 24), (603, [float("inf"), 1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumnRenamed("x", "score")
    found = topk.quantise(table)
    got = topk.search(found.where("id % 20 = 0"), found, 10)
    rows = [(i, whole(np.float32(v))) for i, v in vectors]
    assert sorted(map(tuple, got.select("query_id", "rank", "id", "score").collect())) == brute(rows, [r for r in rows if r[0] % 20 == 0], 10)


def test_few_rows_and_none(spark):
    table = topk.quantise(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>"))
    assert [(r.query_id, r.id) for r in topk.search(table, table).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert topk.search(table.where("id > 5"), table.where("id > 5")).count() == 0
