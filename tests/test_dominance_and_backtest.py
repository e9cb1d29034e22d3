"""Dominance scores against a dense solution, and the back-test against rankings of each part by itself."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lengthball import jobs
from lengthball.plans.ranking import Ratings
from lengthball.sources.readers import load_inputs
from tests.conftest import data_dir


def test_scores_solve_the_walk(spark):
    folder = data_dir("odd")
    rows = sorted(load_inputs(spark, folder).deliveries.collect(), key=lambda b: b.received_at)
    latest = {(b.match_id, b.innings, b.ball_seq): b for b in rows}.values()
    players, weights = set(), defaultdict(int)
    for b in latest:
        if b.innings in (1, 2):
            players |= {("bowler", b.bowler), ("batter", b.striker)} | ({("batter", b.player_dismissed)} if b.player_dismissed is not None else set())
            weights[("bowler", b.bowler), ("batter", b.striker)] += b.runs_of_bat
            if b.wicket_type in ("caught", "bowled", "lbw", "stumped") and b.player_dismissed is not None:
                weights[("batter", b.player_dismissed), ("bowler", b.bowler)] += 1
    at = {p: k for k, p in enumerate(sorted(players))}
    walk = np.zeros((len(at), len(at)))
    for (giver, taker), weight in weights.items():
        walk[at[taker], at[giver]] = max(weight, 0)
    total = walk.sum(axis=0)
    walk = np.where(total > 0, walk / np.where(total > 0, total, 1), 1 / len(at))
    want = np.linalg.solve(np.eye(len(at)) - 0.85 * walk, np.full(len(at), 0.15 / len(at)))
    got = {(r.role, r.name): r.score for r in jobs.dominance_rank(spark, folder).collect()}
    assert set(got) == players and sum(got.values()) == pytest.approx(1)
    assert max(abs(got[p] - want[k]) for p, k in at.items()) < 1e-9


def test_backtest_compares_separate_rankings(spark):
    folder = data_dir("sf0.01")
    i = load_inputs(spark, folder)
    got = {(r.season, r.measure): r for r in jobs.rating_backtest(spark, folder).collect()}
    seasons = sorted(r[0] for r in i.deliveries.select("season").distinct().collect())
    assert len(got) == 5 * (len(seasons) - 1) and {s for s, _ in got} == set(seasons[:-1])
    season = seasons[len(seasons) // 2]
    parts = []
    for part in (i.deliveries.where(F.col("season") <= season), i.deliveries.where(F.col("season") > season)):
        rank = Ratings(part, i.batters, i.venues).zscore_ranking.toPandas().dropna(subset="combined_z_score").set_index("bowler")
        conceded = part.where("innings IN (1, 2)").groupBy("bowler").agg(F.sum(F.expr("runs_of_bat + extras - legbyes - byes")).alias("c")).toPandas()
        rank["economy"] = conceded.set_index("bowler")["c"] / rank["total_overs"]
        rank["wickets_per_over"] = rank["total_wickets"] / rank["total_overs"]
        parts.append(rank)
    both = parts[0].index.intersection(parts[1].index)
    assert len(both) > 3
    for measure in ("combined_z_score", "economy_impact", "wicket_impact_per_over", "economy", "wickets_per_over"):
        x, y, z = (pd.to_numeric(p.loc[both, m]).rank() for p, m in ((parts[0], measure), (parts[1], measure), (parts[1], "combined_z_score")))
        r = got[season, measure]
        assert (r.bowlers, r.repeats, r.predicts) == (len(both), pytest.approx(x.corr(y)), pytest.approx(x.corr(z)))
