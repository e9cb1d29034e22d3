"""Links between spellings against known players, and their parts against comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest

from lengthball.functions.names import fold_text
from lengthball.plans import linkage

FEED = "striker string, non_striker string, player_dismissed string, bowler string, batting_team string, bowling_team string, season int"
LOOKUP = "Player string, Average double"


def respelled(rng: random.Random, name: str) -> str:
    """Made up: another way in which a scorer might type ``name``."""
    given, surname = name.split(" ")
    cut = rng.randrange(1, len(surname))
    return rng.choice([f"{given[0]} {surname}", f"{given[0]}. {surname}", name.upper(), f" {given}  {surname}",
                       f"{given} {surname[:cut]}{surname[cut + 1:]}", f"{given} {surname[:cut]}x{surname[cut:]}"])


def league(seed: int, players: int = 400):
    """Made-up players, many of whom share names, and the feed and lookup that spell some of them in two ways."""
    rng = random.Random(seed)
    syllables = [a + b for a, b in product("bdfgklmnprstvz", "aeiou")]
    surnames = ["".join(rng.choices(syllables, k=3)).capitalize() for _ in range(players // 3)]
    givens = ["".join(rng.choices(syllables, k=2)).capitalize() for _ in range(30)]
    person, feed, lookup = {}, [], []
    while len(set(person.values())) < players:
        name = f"{rng.choice(givens)} {rng.choice(surnames)}"
        if name in person:
            continue
        number, team, start = len(person), f"team {rng.randrange(12)}", rng.randrange(2014, 2024)
        spellings = [name, respelled(rng, name)] if rng.random() < 0.25 else [name]
        if any(s in person for s in spellings):
            continue
        for s in spellings:
            person[s] = number
            if rng.random() < 0.2:
                lookup.append((s, 20.0))
            else:
                feed += [(s, None, None, None, team, "other side", season) for season in range(start, start + 3)]
    return person, feed, lookup


@pytest.mark.parametrize("seed", [1, 2])
def test_links_find_the_players_behind_the_spellings(spark, seed):
    person, feed, lookup = league(seed)
    rows = linkage.link_player_names(spark.createDataFrame(feed, FEED), spark.createDataFrame(lookup, LOOKUP)).collect()
    assert len({(r.name, r.other_name) for r in rows}) == len(rows)
    assert all(r.name < r.other_name and 0 <= r.match_probability <= 1 for r in rows)
    linked = {(r.name, r.other_name) for r in rows if r.match_probability >= 0.5}
    true = {(a, b) for a, b in combinations(sorted(person), 2) if person[a] == person[b]}
    assert len(linked & true) >= 0.9 * len(linked) and len(linked & true) >= 0.9 * len(true), (len(linked & true), len(linked), len(true))


def forms(name: str) -> set[str]:
    shorter = {name[:i] + name[i + 1:] for i in range(len(name))} if len(name) >= 4 else set()
    return {name} | shorter | ({x for x in name.split("-") if x} if "-" in name else set())


def test_close_pairs_and_chance_match_comparing_all_pairs(spark):
    _, feed, lookup = league(3, 120)
    feed += [("Ana Bodefu-Kalemi", None, "Ana Kalemi", "Bo", "team 1", "team 2", 2015), (None, " ", "", None, None, None, None)]
    people = linkage.players(spark.createDataFrame(feed, FEED), spark.createDataFrame([*lookup, (None, 1.0), ("Ana Kalemi", None)], LOOKUP))
    known = {r.name: r for r in people.collect()}
    assert known.keys() == {n for row in feed for n in row[:4] if n and n.strip()} | {n for n, _ in lookup}
    for name, r in known.items():
        assert f"{r.given} {r.surname}".strip() == " ".join(fold_text(name).replace(".", " ").split())
    close = {(a, b) for a, b in combinations(sorted(known), 2)
             if known[a].given[:1] == known[b].given[:1] and forms(known[a].surname) & forms(known[b].surname)}
    assert {(r.name, r.other_name) for r in linkage.close_pairs(people).collect()} == close
    assert ("Ana Bodefu-Kalemi", "Ana Kalemi") in close

    pairs = list(combinations(sorted({(r.given, r.surname) for r in known.values()}), 2))
    share = lambda test: max(sum(map(test, pairs)), 0.5) / len(pairs)
    got = linkage.chance_agreement(people)
    assert got["surnames"] == pytest.approx([share(lambda p: p[0][1] == p[1][1]),
                                             share(lambda p: p[0][1] != p[1][1] and bool(forms(p[0][1]) & forms(p[1][1])))])
    initial = lambda given: len(given.split(" ")[0]) == 1
    assert got["given_names"][:2] == pytest.approx([
        share(lambda p: p[0][0] == p[1][0]),
        share(lambda p: p[0][0] != p[1][0] and p[0][0][:1] == p[1][0][:1] and (initial(p[0][0]) or initial(p[1][0])))])


def test_rare_agreement_weighs_more_and_nothing_to_link_is_no_error(spark):
    chance = {"given_names": [0.03, 0.01, 0.01, 0.95], "surnames": [0.001, 0.002], "teams": [0.1, 0.9], "seasons": [0.5, 0.5]}
    found = linkage.learn({("same", "same", "shared", "near"): 50, ("same", "same", None, None): 10,
                           ("other", "same", "other", "apart"): 40, ("other", "near", "other", "near"): 80}, chance, 80_000)
    best, unknown, *others = found.values()
    assert best > unknown > 0.9 and max(others) < 0.1
    for feed, lookup in (([], []), ([("Ana Bodefu", None, None, None, "team 1", None, 2015)], [("Ana Bodefu", 3.0)])):
        result = linkage.link_player_names(spark.createDataFrame(feed, FEED), spark.createDataFrame(lookup, LOOKUP))
        assert result.columns[-1] == "match_probability" and not result.collect()
