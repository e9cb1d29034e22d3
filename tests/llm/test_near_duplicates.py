"""Near-duplicate groups and connected components against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lengthball.llm import neardup
from lengthball.llm.components import connected_components


def groups(nodes, linked):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def word_sets(rows, words):
    out = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        out[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    return out


def brute(rows, words, percent=80):
    sets = word_sets(rows, words)
    ids = sorted(sets)
    linked = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in groups(ids, linked).items()}


def made_up_texts():
    """Random texts, copies and edited copies at every distance, a passage many share, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(40)]
    rows = [None, "", " \t ", "one", "One", "one two", "a b c d", "a b c d", "a b c d e", "x y z x y z x y z x y z " * 3]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 150))]
        rows.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [" ".join([word() for _ in range(60)] + passage) for _ in range(60)]
    chain = [word() for _ in range(120)]
    for _ in range(90):
        chain = list(chain)
        chain[rng.randrange(len(chain))] = word()
        rows.append(" ".join(chain))
    return list(enumerate(rows))


@pytest.mark.parametrize("words,chunk", [(4, 512), (5, 16)])
def test_groups_match_comparing_every_pair(spark, monkeypatch, words, chunk):
    monkeypatch.setattr(neardup, "CHUNK", chunk)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, words).collect()}
    assert got == brute(rows, words)


def test_collisions_are_those_of_comparing_signatures():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 1 << 40, (6, neardup.COORDINATES))
    signatures = base[rng.integers(0, 6, 200)]
    changed = rng.random(signatures.shape) < rng.choice([0.05, 0.3, 0.5], 200)[:, None]
    signatures = np.where(changed, rng.integers(0, 1 << 40, signatures.shape), signatures)
    postings, wanted = neardup.Postings(signatures), rng.random(200) < 0.7
    for i in range(200):
        alike = wanted & (np.count_nonzero(signatures == signatures[i], axis=1) >= neardup.MIN_MATCHES)
        assert postings.collide(i, wanted).tolist() == np.flatnonzero(alike).tolist()


def test_repeated_and_missing_ids_and_no_documents(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in neardup.near_duplicates(docs).orderBy("doc_id").collect()]
    assert got == [(5, 5, True), (5, 5, True), (7, 5, False)]
    assert neardup.near_duplicates(docs.where("doc_id > 9")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301), (-5, 300)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = groups({n for e in edges if e[0] != e[1] for n in e}, edges[:0] + [e for e in edges if e[0] != e[1]])
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
