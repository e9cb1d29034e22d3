"""Whitening against numpy's own eigenvectors; the vectors are made up for the tests."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from lengthball.llm import jobs, whitening
from lengthball.sources.readers import read_table
from tests.conftest import data_dir


def cases():
    rng = np.random.default_rng(0)
    yield np.array([[3.0]])
    yield np.diag([2.0, 2.0, 2.0, 1.0, 5.0, 5.0])
    yield np.array([[1.0, 2.0], [2.0, 1.0]])
    yield np.ones((7, 7))
    for n in (3, 5, 64, 200):
        x = rng.standard_normal((n, n))
        yield x @ x.T
    q, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    yield (q * np.r_[[9, 9, 9 - 1e-9, 9 - 1e-6], np.linspace(1, 8, 36)]) @ q.T  # a cluster
    yield (q * np.r_[[1e12, 1], np.zeros(38)]) @ q.T
    path = np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    yield path  # its largest eigenvalues agree in 14 digits


@pytest.mark.parametrize("matrix", list(cases()), ids=lambda m: f"{len(m)} wide")
def test_leading_components(matrix):
    values, vectors = whitening.leading_components(matrix, 4)
    norm = np.linalg.norm(matrix, 2)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.abs(values - want).max() <= 1e-13 * norm * len(matrix) ** 0.5
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max() <= 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * norm * len(matrix) ** 0.5


def plainly_whitened(rows: dict[int, list], k: int = 4) -> dict:
    """From the definitions, with exact fractions up to the covariance."""
    usable = {i: v for i, v in rows.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = max(map(len, usable.values()))
    x = {i: tuple(math.floor(256 * float(c)) for c in v) + (0,) * (width - len(v)) for i, v in usable.items()}
    different = sorted(set(x.values()))
    n, sums = len(different), [sum(c) for c in zip(*different)]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums)] for v in different])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    far = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in x.items()}
    on = {i: np.array([float(Fraction(n * c - s, n)) for c, s in zip(v, sums)]) @ vectors / np.sqrt(values) for i, v in x.items()}
    return {(i, j + 1): (n, far[i], on[i][j], values[j] / centred.var(axis=0).sum()) for i in x for j in range(k)}


def assert_whitened(got, want):
    assert {(r.vec_id, r.component) for r in got} == set(want) and len(got) == len(want)
    signs: dict[int, float] = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        n, far, on, share = want[r.vec_id, r.component]
        sign = signs.setdefault(r.component, math.copysign(1, r.whitened * on))
        assert (r.n, r.deviation) == (n, far) and r.whitened == pytest.approx(sign * on, abs=1e-8)
        assert r.explained == pytest.approx(share, rel=1e-9) and r.identity_error <= 1e-9


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, name):
    rows = {r.vec_id: r.embedding for r in read_table(spark, data_dir(name), "embeddings").collect()}
    assert_whitened(jobs.whitened_vectors(spark, data_dir(name)).collect(), plainly_whitened(rows))


SCHEMA = "vec_id long, embedding array<double>, n string, id string, v string"


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: list(map(float, rng.standard_normal(5))) for i in range(40)} | {50: [1.0, 2.0], 51: None, 52: [1.0, None], 53: [math.nan] * 5,
                                                                                   54: [math.inf, 0.0], 55: [-0.0] * 5, 56: []}
    vectors |= {100 + i: vectors[3] for i in range(30)}
    rows = [(i, v, "x", "y", "z") for i, v in vectors.items()]
    got = whitening.whitened_table(spark.createDataFrame([*rows, (None, [9.0] * 5, "", "", "")], SCHEMA)).collect()
    assert_whitened(got, plainly_whitened(vectors))


def test_nothing_to_learn(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]):
        table = spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)
        assert whitening.whitened_table(table).collect() == []


def test_very_large_entries(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0], "", "", ""), (2, [-1e300, 1.0], "", "", ""), (3, [0.5, 2.0], "", "", "")], SCHEMA)
    got = whitening.whitened_table(table, k=1).collect()
    assert len(got) == 3 and all(math.isfinite(r.whitened) for r in got)
