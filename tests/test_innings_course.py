"""Survival, runs left, sequences before wickets and turning points against plain recomputation from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from lengthball import jobs
from lengthball.plans.innings_course import falling_both_ways
from lengthball.plans.turning_points import best_periods
from lengthball.sources.readers import load_inputs
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def balls(spark, folder):
    """The latest version of each delivery, innings by innings."""
    rows = sorted(load_inputs(spark, folder).deliveries.collect(), key=lambda b: b.received_at)
    latest = {(b.match_id, b.innings, b.ball_seq): b for b in rows}
    return [latest[k] for k in sorted(latest)]


def out(ball) -> bool:
    return ball.wicket_type is not None and ball.wicket_type != "retired hurt"


def test_survival_is_the_product_limit(spark, folder, balls):
    lengths, dismissed = Counter(), set()
    for b in balls:
        if b.innings in (1, 2):
            for name in filter(None, {b.striker, b.non_striker, b.player_dismissed} - {None}):
                lengths[b.match_id, b.innings, name] += name == b.striker and not b.wides
            if out(b) and b.player_dismissed is not None:
                dismissed.add((b.match_id, b.innings, b.player_dismissed))
    careers = defaultdict(list)
    for key, n in lengths.items():
        careers[key[2]].append((n, key in dismissed))
    want = {}
    for batter, career in careers.items():
        stays = 1.0
        for n in sorted({n for n, _ in career}):
            risk, fell = sum(m >= n for m, _ in career), sum((n, True) == c for c in career)
            stays *= 1 - fell / risk
            want[batter, n] = (risk, fell, pytest.approx(stays, abs=1e-12))
    got = jobs.batter_survival(spark, folder).collect()
    assert {(r.batter, r.balls): (r.at_risk, r.dismissals, r.survival) for r in got} == want and len(got) == len(want)


def test_runs_left(spark, folder, balls):
    runs, cases = defaultdict(list), 0
    for _, innings in groupby((b for b in balls if b.innings == 1 and 0 <= b.over < 20), key=lambda b: b.match_id):
        innings = list(innings)
        if max(b.over for b in innings) < 19 and sum(map(out, innings)) < 10:
            continue
        for over in {int(b.over) for b in innings}:
            lost = sum(out(b) for b in innings if int(b.over) < over)
            runs[20 - over, lost].append(sum(b.runs_of_bat + b.extras for b in innings if int(b.over) >= over))
    got = {(r.overs_left, r.wickets_lost): r for r in jobs.expected_runs_remaining(spark, folder).collect()}
    assert set(got) == set(runs)
    for key, r in got.items():
        assert r.cases == len(runs[key]) and r.mean_runs == pytest.approx(sum(runs[key]) / len(runs[key]))
        assert r.resource_share == pytest.approx(r.expected_runs / got[20, 0].expected_runs)
    fitted = {k: r.expected_runs for k, r in got.items()}
    assert all(fitted[a] >= fitted[b] - 1e-9 for a in got for b in got if a[0] >= b[0] and a[1] <= b[1])
    assert sum(r.cases * r.expected_runs for r in got.values()) == pytest.approx(sum(sum(r) for r in runs.values()))


def test_the_fit_is_the_best_one():
    rng = np.random.default_rng(0)
    for n, m in ((1, 1), (3, 2), (2, 3), (3, 3)):
        for _ in range(15):
            weights, means = rng.integers(0, 4, (n, m)).astype(float), rng.integers(0, 6, (n, m)).astype(float)
            weights[0, 0] += 1
            cells = [tuple(c) for c in np.argwhere(weights > 0)]
            # the best values are means of an upper end of the cells within a lower end, at their extremes
            ends = [set(s) for k in range(1, len(cells) + 1) for s in combinations(cells, k)
                    if all(b in s for a in s for b in cells if b[0] >= a[0] and b[1] <= a[1])]
            tails = [set(cells) - e for e in ends if len(e) < len(cells)] + [set(cells)]
            mean = lambda part: sum(weights[c] * means[c] for c in part) / sum(weights[c] for c in part)
            got = falling_both_ways(weights, means)
            for c in cells:
                assert got[c] == pytest.approx(max(min(mean(u & t) for t in tails if c in t) for u in ends if c in u))


@pytest.mark.parametrize("share", [0.001, 0.0])
def test_sequences_before_wickets(spark, folder, balls, share):
    seen, fell = Counter(), Counter()
    credited = lambda b: b.wicket_type in ("caught", "bowled", "lbw", "stumped")
    for _, innings in groupby(balls, key=lambda b: (b.match_id, b.innings)):
        signs = []
        for b in innings:
            for k in range(1, min(6, len(signs)) + 1):
                seen[" ".join(signs[-k:])] += 1
                fell[" ".join(signs[-k:])] += credited(b)
            signs.append("W" if out(b) else "E" if (b.wides or 0) > 0 or (b.noballs or 0) > 0 else str(b.runs_of_bat))
    usual = sum(map(credited, balls)) / len(balls)
    want = {s: (n, fell[s], pytest.approx(fell[s] / n / usual)) for s, n in seen.items() if n >= share * len(balls) and fell[s] / n > usual}
    got = jobs.wicket_build_up(spark, folder, min_share=share).collect()
    assert {r.sequence: (r.occurrences, r.wickets, r.lift) for r in got} == want


def every_split(ratings):
    """The least cost over all splits, and the fewest periods that reach it."""
    n = len(ratings)
    penalty = np.log(n) * np.mean(np.diff(ratings) ** 2) if n > 1 else 0.0
    splits = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            parts = np.split(ratings, cuts)
            splits.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), len(parts)))
    least = min(splits)[0]
    return least, min(k for cost, k in splits if cost <= least + 1e-9), penalty


def test_periods_are_the_best_of_all_splits():
    rng = np.random.default_rng(2)
    careers = [np.array([1.5]), np.full(9, 2.25), np.r_[np.full(6, -3.0), np.full(6, 3.0)], np.array([1.0, 2.0])]
    careers += [np.round(rng.normal(rng.choice([-4, 0, 4], 11).cumsum() * rng.integers(0, 2), 1), 2) for _ in range(20)]
    for ratings in careers:
        starts = best_periods(ratings)
        least, fewest, penalty = every_split(ratings)
        parts = np.split(ratings, starts[1:])
        assert sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts) == pytest.approx(least, abs=1e-8)
        assert len(starts) == fewest


def test_turning_points_cover_every_career(spark, folder):
    careers = defaultdict(list)
    for r in jobs.bowler_form_index(spark, folder).collect():
        if r.rating is not None:
            careers[r.bowler].append((r.match_start, r.match_id, float(r.rating)))
    got = defaultdict(list)
    for r in jobs.bowler_turning_points(spark, folder).collect():
        got[r.bowler].append(r)
    assert set(got) == set(careers)
    for bowler, periods in got.items():
        career, at, before = sorted(careers[bowler]), 0, None
        assert sorted(p.period for p in periods) == list(range(1, len(periods) + 1))
        for p in sorted(periods, key=lambda p: p.period):
            part = career[at:at + p.matches]
            assert (p.first_match_id, p.last_match_id) == (part[0][1], part[-1][1])
            assert p.mean_rating == pytest.approx(sum(r for *_, r in part) / len(part))
            assert p.change == (None if before is None else pytest.approx(p.mean_rating - before))
            at, before = at + p.matches, p.mean_rating
        assert at == len(career)
