"""Opponent-adjusted rates against a direct solution, and chase chances against ball-by-ball counting."""

from __future__ import annotations

import glob
import os
from collections import defaultdict

import numpy as np
import pytest

from lengthball import jobs
from lengthball.plans import clean, models, opponents
from lengthball.sources import tables
from lengthball.sources.readers import load_inputs
from lengthball.sources.tables import TableStore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def latest(spark):
    deliveries = load_inputs(spark, data_dir("odd")).deliveries
    return deliveries, [r.asDict() for r in clean.upsert(deliveries).collect()]


def test_rates_solve_the_equations_of_all_players(latest):
    deliveries, balls = latest
    rows = [(b, b["runs_of_bat"] + b["extras"] - b["legbyes"] - b["byes"]) for b in balls
            if b["innings"] in (1, 2) and b["legbyes"] is not None and b["byes"] is not None]
    by_over, by_player = defaultdict(list), defaultdict(list)
    for b, runs in rows:
        by_over[b["innings"], int(b["over"])].append(runs)
    players = sorted({("bowler", b["bowler"]) for b, _ in rows} | {("batter", b["striker"]) for b, _ in rows})
    place = {p: k for k, p in enumerate(players)}
    left, right = np.eye(len(players)) * 60.0, np.zeros(len(players))
    for b, runs in rows:
        pair = ("bowler", b["bowler"]), ("batter", b["striker"])
        for p in pair:
            by_player[p].append(runs)
            right[place[p]] += runs - np.mean(by_over[b["innings"], int(b["over"])])
            for q in pair:
                left[place[p], place[q]] += 1
    effect, mean = np.linalg.solve(left, right), np.mean([runs for _, runs in rows])
    got = {(r["role"], r["name"]): r for r in opponents.opponent_adjusted_rates(deliveries).collect()}
    assert set(got) == set(players)
    for p, r in got.items():
        assert r["deliveries"] == len(by_player[p]) and r["raw_rate"] == pytest.approx(6 * np.mean(by_player[p]))
        assert r["adjusted_rate"] == pytest.approx(6 * (mean + effect[place[p]]), abs=1e-7)


def test_chase_chances(spark, latest, scratch):
    chases = defaultdict(list)
    for b in latest[1]:
        if b["innings"] == 2:
            chases[b["match_id"]].append(b)
    want = {}
    for match, balls in chases.items():
        targets = [b["final_or_needed_score"] for b in balls if b["final_or_needed_score"] is not None]
        needed, lost = max(targets, default=None), 0
        if needed is None:
            continue
        won = sum(b["runs_of_bat"] + b["extras"] for b in balls) >= needed
        for b in sorted(balls, key=lambda b: b["ball_seq"]):
            want[match, b["ball_seq"]] = (b["bowler"], needed, lost, won)
            needed -= b["runs_of_bat"] + b["extras"]
            lost += b["wicket_type"] not in (None, "retired hurt")
    rows = jobs.chase_win_probability_added(spark, data_dir("odd"), tables=scratch).collect()
    assert {(r["match_id"], r["ball_seq"]): (r["bowler"], r["runs_needed"], r["wickets_lost"], r["won"]) for r in rows} == want
    assert len(rows) == len(want) and all(0 <= r["win_probability"] <= 1 for r in rows)
    for match in {r["match_id"] for r in rows}:
        own = sorted((r for r in rows if r["match_id"] == match), key=lambda r: r["ball_seq"])
        # What the balls took together leads from the first chance to the result.
        assert sum(r["swing"] for r in own) == pytest.approx(own[0]["win_probability"] - own[0]["won"])
    error = TableStore(scratch).read(spark, "win_probability_error").first()
    assert error["error"] < 0.9 * error["constant_guess_error"]
    by_bowler = TableStore(scratch).read(spark, "win_probability_by_bowler")
    assert sum(r["deliveries"] for r in by_bowler.collect()) == len(rows)


def test_an_empty_feed_gives_empty_results(spark, latest):
    none = latest[0].where("false")
    assert opponents.opponent_adjusted_rates(none).count() == 0
    assert models.chase_win_probability(none).count() == 0


def test_a_rating_job_publishes_its_table_and_leaves_no_stages(spark, scratch, monkeypatch):
    for module in (jobs, tables):
        monkeypatch.setattr(module, "shared_dir", lambda session: scratch)
    for name in ("zscore_ranking", "over_summary"):
        rows = getattr(jobs, name)(spark, data_dir("odd")).count()
        published = glob.glob(f"{scratch}/lengthball/tables/*/{name}")
        assert rows and len(published) == 1 and spark.read.parquet(published[0]).count() == rows
    assert os.listdir(f"{scratch}/lengthball/stages") == []
