r"""Chat transcripts as one training text each, with a loss mask over the assistant's words.

A turn is written as ``### role:``, a line feed, the text, and ``</turn>`` on a
line of its own.  A backslash inside a role or text keeps the next character
from being read as part of the template: every backslash is doubled, ``##``
becomes ``#\#`` and ``</`` becomes ``<\/``, so neither mark can occur inside a
text and dropping the escapes restores it exactly.

Texts are assembled column by column.  The lengths of all segments of a batch
give their places in one preallocated buffer, numpy copies headers and contents
there, and the buffer becomes an Arrow column without another copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = b"### ", b":\n", b"\n</turn>\n"
LEARNED_ROLE = "assistant"
#: Characters of turns assembled at once; copying takes about 20 times as many bytes of memory.
BLOCK_CHARS = 1 << 22

_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def escape(texts: pa.Array, role: bool = False) -> pa.Array:
    """``texts`` with everything that could read as template marked by a backslash."""
    for old, new in (("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/"), *([("\n", "\\\n")] if role else [])):
        texts = pc.replace_substring(texts, pattern=old, replacement=new)
    return texts


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def _raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each value starts and ends in them."""
    texts = texts.cast(pa.large_string())
    texts = pa.concat_arrays([texts]) if texts.offset == 0 else pa.array(texts.to_pylist(), pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[:len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), ends


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns written after each other: the bytes, each turn's end, and where each text starts."""
    n = len(texts)
    fixed = [np.frombuffer(x, np.uint8) for x in (OPEN, AFTER_ROLE, CLOSE)]
    role_bytes, role_ends = _raw(escape(roles, role=True))
    text_bytes, text_ends = _raw(escape(texts))
    sources = [fixed[0], role_bytes, fixed[1], text_bytes, fixed[2]]
    starts = [np.zeros(n, np.int64), role_ends[:-1], np.zeros(n, np.int64), text_ends[:-1], np.zeros(n, np.int64)]
    lengths = np.column_stack([np.full(n, len(OPEN)), np.diff(role_ends), np.full(n, len(AFTER_ROLE)),
                               np.diff(text_ends), np.full(n, len(CLOSE))]).astype(np.int64)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    places = ends - lengths
    out = np.empty(ends[-1, -1] if n else 0, np.uint8)
    for k, source in enumerate(sources):
        within = np.arange(lengths[:, k].sum()) - np.repeat(np.cumsum(lengths[:, k]) - lengths[:, k], lengths[:, k])
        out[np.repeat(places[:, k], lengths[:, k]) + within] = source[np.repeat(starts[k], lengths[:, k]) + within]
    return out, ends[:, -1], places[:, 3]


def format_turns(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation from rows (conv_id, turn, role, text).

    Returns conv_id, ``part``, ``n_turns``, ``formatted`` and ``loss``, the byte
    spans of ``formatted`` to learn from.  Turns are in order of ``turn`` (null
    first), then role and text.  A conversation that crosses the edge of a batch
    comes in several parts of whole turns, numbered from 0 and next to each other
    in order, so its length is not bounded by memory.  A null role or text is
    empty; repeated rows are turns of their own; rows with a null conv_id form
    one conversation; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = (), 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)
            blocks = np.cumsum(sizes, dtype=np.int64) // BLOCK_CHARS
            for block in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
                if not len(block):
                    continue
                rows = batch.slice(int(block[0]), len(block))
                roles = pc.fill_null(rows.column(1), "")
                out, ends, texts = assemble(roles, pc.fill_null(rows.column(2), ""))
                ids = rows.column(0).to_pylist()
                first = [k for k in range(len(ids)) if k == 0 or ids[k] != ids[k - 1]]
                after = [*first[1:], len(ids)]
                stops = np.concatenate(([0], ends[np.array(after) - 1])).astype(np.int64)
                learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
                owner = np.searchsorted(first, learned, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(texts[learned] - stops[owner]), pa.array(ends[learned] - len(CLOSE) - stops[owner])],
                    names=["start", "end"])
                part = part + 1 if last == (ids[0],) else 0
                parts = [part, *[0] * (len(first) - 1)]
                last, part = (ids[-1],), parts[-1]
                formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(stops), pa.py_buffer(out))
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[k] for k in first], pa.int64()), pa.array(parts, pa.int32()),
                    pa.array(np.subtract(after, first), pa.int64()), formatted.cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32()), spans)],
                    names=["conv_id", "part", "n_turns", "formatted", "loss"])

    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, part int, n_turns long, formatted string, loss array<struct<start: long, end: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    close, after_role = CLOSE.decode(), AFTER_ROLE.decode()
    turns = (turn[len(OPEN):].split(after_role, 1) for turn in formatted.split(close)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read from the result of :func:`format_turns`.

    Parts of a conversation follow each other, so they are digested as they pass.
    """
    columns = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []

        def close(done: list) -> None:
            if state:
                conv_id, n_turns, turns, loss_chars, loss, chars = state
                done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def batch_of(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done], schema=pa.schema([
                (c, pa.string() if c.endswith("sha256") else pa.int64()) for c in columns]))

        for batch in batches:
            done: list = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    close(done)
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, said in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                raw = text.encode()
                for span in row["loss"]:
                    learned = unescape(raw[span["start"]:span["end"]].decode())
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(text)
            yield batch_of(done)
        done = []
        close(done)
        yield batch_of(done)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
