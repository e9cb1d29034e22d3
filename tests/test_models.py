"""Features of the two models against plain Python, and held-out error against a constant guess."""

from __future__ import annotations

from collections import defaultdict

from lengthball import jobs
from lengthball.plans import models
from lengthball.sources.readers import load_inputs
from tests.conftest import data_dir


def test_match_state_counts_the_latest_version_of_each_ball_once(spark):
    i = load_inputs(spark, data_dir("odd"))
    latest = {}
    for r in i.deliveries.where("innings IN (1, 2)").collect():
        key = (r.match_id, r.innings, r.ball_seq)
        if key not in latest or r.received_at > latest[key].received_at:
            latest[key] = r
    state, totals = {}, defaultdict(lambda: [0, 0])
    for key in sorted(latest):
        runs, fell = state[key] = tuple(totals[key[:2]])
        r = latest[key]
        totals[key[:2]] = [runs + r.runs_of_bat + r.extras, fell + (r.wicket_type not in (None, "retired hurt"))]
    got = models.delivery_features(i.deliveries, i.venues).collect()
    assert {(r.runs_so_far, r.wickets_down) == state[r.match_id, r.innings, r.ball_seq] for r in got} == {True}
    without = [r for r in got if r.no_target]
    assert without and all(r.required_rate == 0 for r in without)
    assert max(r.required_rate for r in got) <= 36


def test_expected_runs_beat_a_constant_guess_on_held_out_matches(spark, sf001):
    rows = jobs.expected_over_runs_model(spark, sf001).collect()
    train, test = ([r for r in rows if r.split == s] for s in ("train", "test"))
    mean = sum(r.runs for r in train) / len(train)
    error = lambda guess: sum((r.runs - guess(r)) ** 2 for r in test)
    assert test and error(lambda r: r.expected_runs) < error(lambda r: mean)
