"""The prefix trie against a plain trie of tuples; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lengthball.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, last string"


def plain_trie(sequences: dict[int, list[tuple]]) -> set[tuple]:
    """Every node worked out from its definition."""
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(sequences[c]) == len(node))
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items()}


def trie(spark, sequences, extra=()):
    rows = [(c, k, role, text, "x", "y") for c, turns in sequences.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, *extra], SCHEMA)
    got = prefixes.prefix_trie(turns, spark.createDataFrame([(c,) for c in [*sequences, *sequences, None]], "conv_id long")).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


def test_nodes_are_those_of_a_plain_trie(spark):
    rng = random.Random(0)
    words = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "é🙂"), ("user", "a longer text")]
    sequences = {c * 977: [rng.choice(words) for _ in range(rng.randrange(6))] for c in range(300)}
    sequences |= {-c: [words[0]] * 3 for c in range(1, 5000, 7)}  # a very common conversation
    assert trie(spark, sequences, [(None, 0, "user", "no id", "", "")]) == plain_trie(sequences)


@pytest.mark.parametrize("sequences", [{}, {5: []}, {5: [], 3: []}, {1: [("a", "b")]}, {1: [("ab", "c")], 2: [("a", "bc")]},
                                       {2: [("a", "bb")], 3: [("a", "bb"), ("a", "bb")], 1: [("a", "bb"), ("a", "c"), ("d", "e")]}])
def test_small_tries(spark, sequences):
    assert trie(spark, sequences) == (plain_trie(sequences) if sequences else set())


def test_order_of_turns_and_nulls(spark):
    turns = [(1, 2, "b", "second"), (1, None, None, None), (2, 0, "", ""), (2, 7, "b", "second"), (3, 1, "x", "p"), (3, 1, "x", "q"),
             (4, 5, "x", "q"), (4, 5, "x", "p")]
    got = prefixes.prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in got} == {(1, 0, 4), (1, 1, 2), (1, 2, 2), (3, 1, 2), (3, 2, 2)}
