"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound
into one vector by multiplying the three, each cyclically shifted by its place,
and a text is the sum of its runs' vectors.  A language's prototype is the sum
of its texts' vectors at unit length, and a text is given the language whose
prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Entries of a vector.
WIDTH = 1024
#: Texts and characters bundled at once, and letter runs multiplied at once: they bound memory.
GROUP_TEXTS, GROUP_CHARS, RUN_BLOCK = 128, 1 << 20, 4096
#: Texts whose vectors are held at once.
BATCH_TEXTS = 1024
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000), points, 0)


@lru_cache(maxsize=1 << 15)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of one letter, the same in every process; 0 is the gap between words."""
    return np.random.default_rng(code).integers(0, 2, WIDTH, dtype=np.int8) * 2 - 1


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-case letters of ``text`` with one 0 for each gap; empty if it has no letter."""
    if not text:
        return np.empty(0, np.uint32)
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not codes.any():
        return np.empty(0, np.uint32)
    padded = np.concatenate(([0], codes, [0]))  # so that a single letter makes a run of three
    return padded[np.concatenate(([True], (padded[1:] != 0) | (padded[:-1] != 0)))]


def _add(total: np.ndarray, codes: list[np.ndarray], rows: list[int]) -> None:
    """Adds the letter runs of ``codes`` to the rows of ``total`` that they belong to."""
    flat = np.concatenate(codes)
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    alphabet = np.unique(flat)
    place = np.zeros(int(alphabet[-1]) + 1, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    place = place[flat]
    whole = owner[2:] == owner[:-2]
    size = len(alphabet)
    run = (place[:-2] * size + place[1:-1]) * size + place[2:]
    # one sort counts every run in every text, and leaves the runs in order
    key, count = np.unique((run * len(codes) + owner[2:])[whole], return_counts=True)
    of, text = np.divmod(key, len(codes))
    first = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
    runs = of[first]
    column = np.repeat(np.arange(len(runs)), np.diff(np.append(first, len(of))))
    vectors = np.stack([letter_vector(int(c)) for c in alphabet])
    shifted = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors
    for start in range(0, len(runs), RUN_BLOCK):
        block = runs[start:start + RUN_BLOCK]
        bound = shifted[0][block // size ** 2] * shifted[1][block // size % size] * shifted[2][block % size]
        low, high = np.searchsorted(column, (start, start + len(block)))
        weights = np.zeros((len(codes), len(block)), np.float32)
        weights[text[low:high], column[low:high] - start] = count[low:high]
        total[rows] += weights @ bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """A row of unit length for each text; zeros for a text without a letter."""
    total = np.zeros((len(texts), WIDTH), np.float32)
    codes: list[np.ndarray] = []
    rows: list[int] = []
    waiting = 0

    def flush():
        nonlocal codes, rows, waiting
        if codes:
            _add(total, codes, rows)
        codes, rows, waiting = [], [], 0

    for row, text in enumerate(texts):
        own = letter_codes(text)
        for start in range(0, max(len(own) - 2, 0), GROUP_CHARS):
            part = own[start:start + GROUP_CHARS + 2]
            if row in rows or len(codes) == GROUP_TEXTS or waiting + len(part) > GROUP_CHARS:
                flush()
            codes.append(part)
            rows.append(row)
            waiting += len(part)
    flush()
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return total / np.where(length == 0, 1, length)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Prototypes by language from the rows of ``docs`` with a language.

    Each task bundles its own rows; the sums over tasks are Spark's.  Only the
    finished prototypes (one vector a language) come to the caller.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors, langs = text_vectors(batch.column(0).to_pylist()), np.array(batch.column(1).to_pylist(), object)
            for name in set(langs):
                sums[name] = sums.get(name, 0) + vectors[langs == name].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                names=["lang", "vector"])

    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    parts = labelled.mapInArrow(run, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row.lang, np.zeros(WIDTH))[row.pos] = row.value
    return {name: v / np.linalg.norm(v) for name, v in sorted(found.items()) if v.any()}


def label(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``lang_pred`` and ``score`` (the cosine, 0 to 1) beside it.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was learned.  Of equal cosines the first language in
    alphabetical order wins.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, WIDTH).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                rows = batch.column(0).slice(start, BATCH_TEXTS)
                vectors = text_vectors(pc.struct_field(rows, text).to_pylist())
                cosines = np.column_stack([vectors @ matrix, np.full(len(vectors), -2)])
                best = cosines.argmax(axis=1)
                known = vectors.any(axis=1) & bool(names)
                yield pa.RecordBatch.from_arrays([
                    rows, pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, cosines.max(axis=1), 0).clip(0, 1).astype(np.float64))],
                    names=["row", "lang_pred", "score"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return packed.mapInArrow(run, StructType([*packed.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ``lang_pred``, ``score``) for every row of ``docs``, as :func:`label` finds them."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    return label(source, prototypes).select(F.col("row.id").alias(id_col), "lang_pred", "score")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that no prototype is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learns from three quarters of the labelled documents and predicts all of them."""
    prototypes = learn(docs.where(~held_out()))
    return predict(docs, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
