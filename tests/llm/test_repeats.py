"""Suffix arrays against sorting, and removed repeats against looking up every string; texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from lengthball.llm import repeats
from lengthball.llm.suffixes import suffix_array


def test_suffix_array_matches_sorting():
    rng = random.Random(0)
    for letters in (1, 2, 3, 5, 200):
        for _ in range(150):
            text = [rng.randrange(letters) for _ in range(rng.randrange(60))]
            assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    text = list(b"graindraining" * 40)
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute(rows, length=repeats.LENGTH):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = b"\x01" * length
        spans = sum(1 for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1]))
        left = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def made_up_texts():
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))
    passage, base = words(120), words(400)
    texts = [None, "", "short", "a" * 399, "b" * 400, "b" * 401, "c" * 1500, "xy" * 700, base, base, words(300)]
    texts += [words(rng.randrange(60)) + passage[rng.randrange(60):len(passage) - rng.randrange(60)] + words(rng.randrange(60)) for _ in range(40)]
    for _ in range(40):
        copy = base.split(" ")
        for _ in range(rng.randint(1, 9)):
            copy[rng.randrange(len(copy))] = words(1)
        texts.append(" ".join(copy))
    texts += [passage[:200] + base[300:900] + passage[100:], passage + passage]
    return list(enumerate(texts))


def test_stretches_cover_every_string_once_whatever_the_block(monkeypatch):
    text = made_up_texts()[10][1].encode()
    anchors = []
    for block in (1 << 20, 700):
        monkeypatch.setattr(repeats, "BLOCK", block)
        repeats._powers.cache_clear()
        of = {}
        for anchor, _, start, end in repeats.stretches(text):
            for a, x, y in zip(anchor.tolist(), start.tolist(), end.tolist()):
                assert not set(range(x, y + 1)) & set(of)
                of.update(dict.fromkeys(range(x, y + 1), a))
        assert sorted(of) == list(range(len(text) - repeats.LENGTH + 1))
        anchors.append(of)
    repeats._powers.cache_clear()
    assert anchors[0] == anchors[1]


@pytest.mark.parametrize("group", [256, 4, 1])
def test_removed_bytes_match_looking_up_every_string(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start long")
    got = sorted(map(tuple, repeats.digests(repeats.remove_repeats(docs)).collect()), key=str)
    assert got == brute(rows)


def test_repeated_rows_and_no_documents(spark):
    rows = [(1, "q" * 200 + "r" * 300), (1, "q" * 200 + "r" * 300), (None, "s" * 100 + "t" * 500), (2, "u" * 450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeats.digests(repeats.remove_repeats(docs)).collect()), key=str) == brute(rows)
    assert repeats.remove_repeats(docs.where("doc_id > 5")).count() == 0
