"""Whitening of embeddings: projection on leading components, scaled to unit variance.

The covariance is gathered by Spark: every task centres its vectors and multiplies
them, and the tasks' sums are added row by row of the matrix.  What reaches the
caller has the size of one covariance matrix, whatever the number of vectors.
There the leading components are found by the classic route for a few pairs of a
symmetric matrix: Householder reflections to a tridiagonal one, bisection on
Sturm counts for the eigenvalues, and inverse iteration for the vectors,
orthogonalised anew where eigenvalues lie close together.  The components travel
back as a broadcast, and the rows are projected where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lengthball.llm.topk import quantise
from lengthball.sources.tables import materialize

#: Vectors multiplied at once.
BLOCK = 4096
#: Eigenvalues closer than this share of the matrix's norm are a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the reflections that lead there."""
    a, mirrors = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size > 0 else v
        mirrors.append(v)
        rest = a[k + 1:, k + 1:]
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        p = 2 * rest @ v
        w = p - (v @ p) * v
        rest -= np.outer(v, w) + np.outer(w, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def smaller(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each of ``at``: the sign changes of its Sturm sequence."""
    least = EPS * EPS * max(1.0, float((beside ** 2).max(initial=0)))
    count, q = np.zeros(len(at), int), np.ones(len(at))
    for d, e in zip(diagonal, np.concatenate(([0.0], beside ** 2))):
        q = d - at - e / q
        q = np.where(np.abs(q) < least, -least, q)
        count += q < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    around = np.abs(np.concatenate(([0.0], beside))) + np.abs(np.concatenate((beside, [0.0])))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    wanted = len(diagonal) - np.arange(k)  # so many eigenvalues are at most as large
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = smaller(diagonal, beside, middle) >= wanted
        high, low = np.where(below, middle, high), np.where(below, low, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves a tridiagonal system by elimination with row exchanges; vanishing pivots count as ``least``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # each row's entries from its pivot on
    rows[:, 0], rows[:-1, 1], x = diagonal, beside, right.copy()
    for k in range(n - 1):
        under = np.array([beside[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(under[0]) > abs(rows[k, 0]):
            rows[k], under = under, rows[k].copy()
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(rows[k, 0]) < least:
            rows[k, 0] = least
        factor = under[0] / rows[k, 0]
        rows[k + 1] = [under[1] - factor * rows[k, 1], under[2] - factor * rows[k, 2], 0.0]
        x[k + 1] -= factor * x[k]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - rows[k, 1:1 + n - 1 - k] @ x[k + 1:k + 3]) / rows[k, 0]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns.

    Each vector's largest entry is positive.
    """
    diagonal, beside, mirrors = tridiagonal(matrix)
    norm = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0)) or 1.0
    values = leading_values(diagonal, beside, min(k, len(diagonal)))
    found: list[np.ndarray] = []
    for j, value in enumerate(values):
        close = [v for v, other in zip(found, values) if other - value <= CLUSTER * norm]
        vector = np.random.default_rng(j).standard_normal(len(diagonal))
        for _ in range(5):
            vector = _solve(diagonal - value, beside, vector / np.linalg.norm(vector), EPS * norm)
            for _ in range(2):
                for v in close:
                    vector -= (v @ vector) * v
        found.append(vector / np.linalg.norm(vector))
    vectors = np.column_stack(found)
    for at in range(len(mirrors) - 1, -1, -1):
        v = mirrors[at]
        vectors[at + 1:] -= 2 * np.outer(v, v @ vectors[at + 1:])
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A row for each list, filled up with zeros."""
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < pc.list_value_length(lists).to_numpy(zero_copy_only=False)[:, None]] = lists.flatten()
    return out


def without_end_zeros(v: str) -> Column:
    """The array ``v`` up to its last entry that isn't 0, so that vectors of any length are equal if their numbers are."""
    at = F.array_position(F.reverse(F.transform(v, lambda x: x != 0)), F.lit(True))
    return F.slice(v, 1, F.when(at > 0, F.size(v) - at + 1).otherwise(0).cast("int"))


def totals(vectors: DataFrame) -> list[int]:
    """The exact sum of each dimension of ``v``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list[int] = []
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                lists = batch.column(0).slice(start, BLOCK)
                values = _matrix(lists, pc.max(pc.list_value_length(lists)).as_py())
                wide = np.abs(values.astype(float)).max(initial=0) * len(values) >= 2.0 ** 62
                part = values.astype(object if wide else np.int64).sum(axis=0).tolist()
                sums += [0] * (len(part) - len(sums))
                sums[:len(part)] = [a + b for a, b in zip(sums, part)]
        yield pa.RecordBatch.from_arrays([pa.array([[str(s) for s in sums]], pa.list_(pa.string()))], names=["sums"])

    parts = vectors.select("v").mapInArrow(run, "sums array<string>").select(F.posexplode("sums"))
    sums = parts.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    return [int(r.total) for r in sums.orderBy("pos").collect()]  # one number a dimension


def products(vectors: DataFrame, mean: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """The sum of the outer products of all centred ``v`` with themselves, of their projections if ``project`` is given."""
    width = len(mean) if project is None else project.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                centred = _matrix(batch.column(0).slice(start, BLOCK), len(mean)) - mean
                centred = centred if project is None else centred @ project
                total += centred.T @ centred
        yield from rows_of(dict(enumerate(total)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[row] = total.get(row, 0) + part.values.to_numpy()
        yield from rows_of(total)

    def rows_of(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array([r.tolist() for r in rows.values()], pa.list_(pa.float64()))],
                                             names=["row", "part"])

    schema = "row int, part array<double>"
    out = np.zeros((width, width))
    for r in vectors.select("v").mapInArrow(multiply, schema).repartition("row").mapInArrow(add, schema).collect():
        out[r.row] = r.part
    return (out + out.T) / 2


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned: the number of different vectors, their sums, and the components with their variances."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    #: Largest difference between the covariance of the whitened fit list and the identity.
    identity_error: float


def fit(vectors: DataFrame, k: int = 4) -> Whitening:
    """Learns the ``k`` leading components from ``vectors`` (id, v); of equal vectors one counts.

    Components without variance are left out, so there may be fewer than ``k``,
    and none where all vectors are equal or there is none.
    """
    once = materialize(vectors.select("v").distinct(), "distinct-vectors")
    n, sums = once.count(), totals(once)
    if not n or not sums:
        return Whitening(n, sums, np.empty(0), np.empty((len(sums), 0)), np.empty(0), 0.0)
    mean = np.array([s / n for s in sums])
    covariance = products(once, mean) / n
    values, components = leading_components(covariance, k)
    varied = values > len(sums) * EPS * np.trace(covariance)
    values, components = values[varied], components[:, varied]
    error = products(once, mean, components / np.sqrt(values)) / n - np.eye(len(values)) if len(values) else np.zeros(1)
    return Whitening(n, sums, values, components, values / np.trace(covariance), float(np.abs(error).max()))


def whiten(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """(id, component, deviation, whitened) for every row of ``vectors`` (id, v) and component, numbered from 1.

    ``deviation`` is the squared distance from the mean of the fit list, times n
    squared, as an exact whole number; null if it has more than 38 digits.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        k, mean = len(own.variances), np.array([s / own.n for s in own.sums])
        project = own.components / np.sqrt(own.variances)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.slice(start, BLOCK)
                values = _matrix(rows.column(1), len(mean))
                reach = own.n * np.abs(values.astype(float)).max(initial=0) + max(map(abs, own.sums))
                exact = np.int64 if len(mean) * reach ** 2 < 2.0 ** 62 else object
                far = ((own.n * values.astype(exact) - np.array(own.sums, exact)) ** 2).sum(axis=1)
                far = (pa.array(far).cast(pa.decimal128(38, 0)) if exact is np.int64 else
                       pa.array([Decimal(x) if x < 10 ** 38 else None for x in far.tolist()], pa.decimal128(38, 0)))
                each = pa.array(np.repeat(np.arange(len(rows)), k))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    far.take(each), pa.array(((values - mean) @ project).ravel())], names=["id", "component", "deviation", "whitened"])

    if not len(learned.variances):
        return vectors.sparkSession.createDataFrame([], "id long, component int, deviation decimal(38,0), whitened double")
    return vectors.select("id", "v").mapInArrow(run, "id long, component int, deviation decimal(38,0), whitened double")


def whitened_table(embeddings: DataFrame, k: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable row of ``embeddings`` on the ``k`` leading components of all of them.

    Components of a vector are taken as ``floor(scale * x)``.  Rows whose id or
    vector is null, or whose vector holds a null or a number that isn't finite, are left
    out; repeated rows are returned each but learned from once; shorter vectors are
    filled up with zeros; other columns are ignored; an empty table, or one where all vectors are equal, gives no rows.

    Columns: the id, component, n (different vectors), deviation, whitened,
    explained (the component's share of all variance) and identity_error.
    """
    vectors = quantise(embeddings, id_col, vector_col, scale).withColumn("v", without_end_zeros("v"))
    learned = fit(vectors, k)
    shares = F.array(*[F.lit(float(x)) for x in learned.explained]).cast("array<double>")
    return whiten(vectors, learned).select(
        F.col("id").alias(id_col), "component", F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(learned.identity_error).alias("identity_error"))
