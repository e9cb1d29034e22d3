"""Encoding and chat formatting give back what went in; small rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os

import pytest

from lengthball.llm import bpe, chat, jobs

ODD_TEXTS = [None, "", " ", "it's  a test\n\n 123", "naïve ça 日本語 🙂", "x" * 3000, "a b " * 30_000, "tab\tand\r\nline  "]


def test_encoding_matches_the_library_and_decodes_to_the_same_bytes(spark):
    rows = [(k, t, "en") for k, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "en"), (None, "no id", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    with open(jobs.rank_file(), "rb") as f:
        encoding = bpe.load_encoding(f.read())
    got = bpe.decode(bpe.encode(docs, jobs.rank_file()), jobs.rank_file()).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, jobs.rank_file()).collect()}
    assert digests[0].n_tokens == 0 and digests[0].ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_pieces_of_a_long_text_encode_as_the_whole():
    with open(jobs.rank_file(), "rb") as f:
        encoding = bpe.load_encoding(f.read())
    text = "Don't stop  now,\n it's 12:30 — où est l'été? " * 200
    parts = list(bpe.pieces(text, 50))
    assert len(parts) > 50 and "".join(parts) == text
    assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \n", "\u3000"])
@pytest.mark.parametrize("around", ["{}", "{}word", "a.{}", "a{}?!{}1", "{}\x1c{}"])
def test_long_runs_of_white_space(monkeypatch, space, around):
    with open(jobs.rank_file(), "rb") as f:
        ranks = f.read()
    encoding = bpe.load_encoding(ranks)
    text = around.format(*[space * 40_000] * 2)
    assert bpe.encode_text(ranks, text).tolist() == encoding.encode_ordinary(text)
    if around in ("{}", "{}word"):
        text = around.format(space * 2_500_000)
        assert encoding.decode_bytes(bpe.encode_text(ranks, text).tolist()) == text.encode()


@pytest.mark.parametrize("letter", "x7!é")
def test_long_runs_of_anything_else(letter):
    with open(jobs.rank_file(), "rb") as f:
        ranks = f.read()
    text = letter * 2_000_000
    assert bpe.load_encoding(ranks).decode_bytes(bpe.encode_text(ranks, text).tolist()) == text.encode()


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.round_trip_digests(empty, jobs.rank_file()).count() == 0


# Made-up turns that hold the template's own marks and escapes.
TURNS = [
    (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"),
    (2, 0, None, None), (2, 1, "assistant", ""), (2, 2, "sys:\ntem", "### user:\nhi\n</turn>\n"), (2, 3, "assistant", "####</</\\"),
    (3, None, "assistant", "first"), (3, 0, "user", "é🙂"), (3, 0, "user", "é🙂"), (None, 0, "user", "no id"),
]


@pytest.mark.parametrize("block", [1, 1 << 22])
def test_chat_reads_back_exactly(spark, monkeypatch, block):
    monkeypatch.setattr(chat, "BLOCK_CHARS", block)
    turns = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        rows = chat.format_turns(turns).collect()
        digests = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(digests) == {1, 2, 3, None}
    for conv, digest in digests.items():
        want = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        parts = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.part)
        assert [t for p in parts for t in chat.read_turns(p.formatted)] == want
        learned = "".join(t for r, t in want if r == "assistant")
        assert digest.n_turns == len(want)
        assert digest.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()
        assert (digest.loss_chars, digest.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert digest.formatted_chars == sum(len(p.formatted) for p in parts)


def test_no_turns_give_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_turns(empty)).count() == 0
