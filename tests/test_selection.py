"""Replacements against comparing every pair; bowling plans against trying every order."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from lengthball import jobs
from lengthball.config import PHASES
from lengthball.plans import selection
from tests.conftest import data_dir

LENGTHS = [high - low + 1 for _, low, high in PHASES]


def all_nearest(points, k):
    """The sorted distances to the k nearest others of each point."""
    at = np.array([p for _, p in points])
    away = np.sqrt(((at[:, None] - at[None]) ** 2).sum(axis=2))
    return {name: sorted(np.delete(away[i], i))[:k] for i, (name, _) in enumerate(points)}


@pytest.mark.parametrize("n,k", [(400, 10), (6, 10), (1, 3), (0, 3)])
def test_nearest_are_those_of_all_pairs(spark, n, k):
    rng = np.random.default_rng(n)
    at = rng.normal(size=(n, 4)) * rng.choice([0.1, 1, 5], (n, 1))
    at[n // 2:n // 2 + 30] = at[n // 2:n // 2 + 1]
    points = [(f"p{i}" if i else None, [float(x) for x in p]) for i, p in enumerate(at)]
    rows = selection.nearest(spark.createDataFrame(points, "name string, at array<double>"), k).collect()
    assert len({(r.name, r.neighbour) for r in rows}) == len(rows) and all(r.name != r.neighbour for r in rows)
    got = {name: sorted(r.distance for r in rows if r.name == name) for name, _ in points}
    want = all_nearest(points, k) if n else {}
    assert got.keys() == want.keys() and all(got[p] == pytest.approx(want[p]) for p in want)


def test_many_alike_are_compared_in_small_blocks(spark, monkeypatch):
    whole = selection._distances

    def small(a, b):
        assert len(a) <= 32 and len(b) <= 32
        return whole(a, b)
    monkeypatch.setattr(selection, "_distances", small)
    monkeypatch.setattr(selection, "BLOCK", 32)
    monkeypatch.setattr(selection, "MOST_VISITORS", 100, raising=False)
    at = np.random.default_rng(5).normal(size=(400, 4))
    at[200:] = at[0]
    points = [(f"p{i}", p) for i, p in enumerate(at.tolist())]
    rows, want = selection.nearest(spark.createDataFrame(points, "name string, at array<double>"), 5).collect(), all_nearest(points, 5)
    assert len(rows) == 2000 and all(sorted(r.distance for r in rows if r.name == name) == pytest.approx(far) for name, far in want.items())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_similar_bowlers_by_hand(spark, name):
    folder = data_dir(name)
    r = jobs.ratings(spark, folder)
    rated, numbers = [b.bowler for b in r.overall_impact.collect()], {}
    for row in r.phase_impact.where("phase IS NOT NULL").collect():
        numbers[row.bowler, row.innings, row.phase] = row
    columns = []
    for cell in product((1, 2), (p for p, *_ in PHASES)):
        rows = [numbers.get((b, *cell)) for b in rated]
        columns.append([float(x.impact) if x and x.impact is not None else np.nan for x in rows])
        overs = [sum(x.overs_bowled for (who, *_), x in numbers.items() if who == b) for b in rated]
        columns.append([x.overs_bowled / n if x else 0.0 for x, n in zip(rows, overs)])
    table = np.array(columns).T
    spread = np.nanstd(table, axis=0)
    table = np.nan_to_num((table - np.nanmean(table, axis=0)) / np.where(spread > 0, spread, np.inf))
    want, got = all_nearest(list(zip(rated, table)), 10), {}
    for row in jobs.similar_bowlers(spark, folder).collect():
        got.setdefault(row.bowler, []).append(row.distance)
    assert got.keys() == {b for b, d in want.items() if d}
    assert all(sorted(d) == pytest.approx(want[b], abs=1e-9) for b, d in got.items())


def test_best_shares_match_trying_every_order():
    rng = np.random.default_rng(2)
    lengths = [2, 3, 2]
    phase = [p for p, n in enumerate(lengths) for _ in range(n)]
    for _ in range(25):
        impacts = [[None if rng.random() < 0.25 else int(rng.integers(-300, 300)) for _ in lengths] for _ in range(4)]
        valid = [o for o in product(range(4), repeat=7) if all(a != b for a, b in zip(o, o[1:])) and max(map(o.count, o)) <= 2
                 and all(impacts[b][p] is not None for b, p in zip(o, phase))]
        shares = selection.best_shares(impacts, lengths, 2)
        if shares is None or (order := selection.in_order(shares, lengths)) is None:
            assert not valid
        else:
            assert tuple(order) in set(valid)
            assert sum(impacts[b][p] for b, p in zip(order, phase)) == max(sum(impacts[b][p] for b, p in zip(o, phase)) for o in valid)


def test_every_way_to_share_an_innings_has_an_order():
    """Of shares that two bowlers could take over as one, an order for the one is an order for the two, so these are left out."""
    caps = [(n + 1) // 2 for n in LENGTHS]
    fits = lambda c: sum(c) <= 4 and all(x <= cap for x, cap in zip(c, caps))
    choices = [c for c in product(range(5), repeat=3) if fits(c) and sum(c)]
    tried = 0

    def share(taken, start, left):
        nonlocal tried
        if not any(left):
            tried += 1
            order = selection.in_order(taken, LENGTHS)
            assert order is not None and all(a != b for a, b in zip(order, order[1:])), taken
        for k in range(start, len(choices)):
            c = choices[k]
            if all(x <= y for x, y in zip(c, left)) and not any(fits([x + y for x, y in zip(c, t)]) for t in taken):
                share([*taken, c], k, [y - x for x, y in zip(c, left)])

    share([], 0, LENGTHS)
    assert tried > 100


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_plans_keep_the_rules(spark, name):
    folder = data_dir(name)
    impact = {(r.bowler, r.innings, r.phase): r for r in jobs.phase_impact(spark, folder).collect()}
    plans = {}
    for r in jobs.bowling_plan(spark, folder).collect():
        plans.setdefault((r.bowling_team, r.innings), []).append(r)
    assert plans or name == "odd"
    for (_, innings), rows in plans.items():
        rows.sort(key=lambda r: r.over_num)
        names = [r.bowler for r in rows]
        assert [r.over_num for r in rows] == list(range(20)) and max(map(names.count, names)) <= 4
        assert all(a != b for a, b in zip(names, names[1:]))
        for r in rows:
            known = impact[r.bowler, innings, r.phase]
            assert r.impact == known.impact and known.overs_bowled >= 5 and r.plan_impact == sum(x.impact for x in rows)
