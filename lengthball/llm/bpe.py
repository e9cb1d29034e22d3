"""Byte-level BPE encoding and decoding of whole texts with tiktoken.

The rank file is read once where the job is described and travels to the
executors as a broadcast of its bytes (under 1 MB), so executors need no local
copy.  Texts are encoded in pieces cut where the split pattern always ends a
match, which gives the same ids as encoding the whole text at once and keeps
the encoder's working memory small for very long texts.  Very long runs of white
space, which the pattern can't take in one go, are encoded as the one match that
they are.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern that the rank files' vocabularies were built with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White-space characters in a row from which on a run is encoded apart.
LONG_RUN = 1 << 15
#: Characters after which a long text is cut at the next safe boundary.
PIECE_CHARS = 1 << 16

# A word character before a space: a match always ends here, and the next one
# never looks back, so both sides encode as they would together.
_SAFE = re.compile(r"\w(?= )")
# The characters that the split pattern's \s stands for.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_RUN = re.compile(_SPACE + f"{{{LONG_RUN},}}")


@lru_cache(maxsize=4)
def load_encoding(rank_bytes: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents, built once per process."""
    pairs = (line.split() for line in rank_bytes.splitlines() if line.strip())
    return tiktoken.Encoding(
        f"ranks-{hashlib.sha256(rank_bytes).hexdigest()[:12]}", pat_str=pattern, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def runs(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts, with whether each is a very long run of white space.

    The last character of a run belongs to what follows, as the split pattern has it.
    """
    start = 0
    for run in _RUN.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end() - (run.end() < len(text))
        yield text[start:run.start()], False
        yield text[run.start():end], True
        start = end
    yield text[start:], False


def encode_text(rank_bytes: bytes, text: str | None) -> np.ndarray:
    """Token ids of ``text``; no text gives no ids."""
    parts = [np.empty(0, np.uint32)]
    for part, white in runs(text or ""):
        encoding = load_encoding(rank_bytes, r"\s+") if white else load_encoding(rank_bytes)
        parts += [encoding.encode_to_numpy(p, disallowed_special=()) for p in ([part] if white else pieces(part)) if p]
    return np.concatenate(parts).astype(np.int32)


def _read_ranks(docs: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``ids`` array of int) for every row of ``docs``.

    Null and empty texts give an empty array; repeated rows are encoded each;
    a null id stays null; other columns are ignored.
    """
    ranks = _read_ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [encode_text(ranks.value, t.as_py()) for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["id", "ids"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the raw bytes that the ids of each row stand for.

    Bytes rather than text, because a cut list of ids may end inside a
    character.  Null or empty ids give empty bytes.
    """
    ranks = _read_ranks(encoded, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            decoded = [encoding.decode_bytes(x.as_py() or []) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(decoded, pa.binary())], names=["id", "ids", "decoded"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return (source.mapInArrow(run, "id long, ids array<int>, decoded binary")
            .withColumnsRenamed({"id": id_col, "ids": ids_col}))


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``ids``, ``decoded_sha256``) for every row of ``docs``: its token ids and a digest of the bytes they decode to.

    As :func:`encode` and :func:`decode` after each other, in one process a task
    and without passing the bytes on.
    """
    ranks = _read_ranks(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                ids = [encode_text(ranks.value, t.as_py()) for t in rows.column(1)]
                digests = [hashlib.sha256(encoding.decode_bytes(x.tolist())).hexdigest() for x in ids]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(digests, pa.string())],
                    names=["id", "ids", "decoded_sha256"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "id long, ids array<int>, decoded_sha256 string").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document the token count and digests of its ids and of what they decode to."""
    return round_trip(docs, rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "decoded_sha256")
