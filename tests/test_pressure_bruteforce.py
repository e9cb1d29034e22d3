"""Spells, tandem pairs, dot-ball pressure, shrunk matchups, venue-adjusted
impact and the chase pressure swing against brute-force pandas.

The odd tables carry repeated records, later corrections and NULL extras
parts, so the checks cover the latest-version rule and the NULL rules; the
brute force walks each bowler's overs and balls one at a time.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from lengthball import jobs
from tests.conftest import data_dir

CREDITED = {"caught", "bowled", "lbw", "stumped"}
KEY = ["match_id", "innings", "ball_seq"]


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def latest(odd):
    df = pd.read_parquet(f"{odd}/deliveries.parquet")
    df = df.astype({c: object for c in df.columns if isinstance(df[c].dtype, pd.CategoricalDtype)})
    df = df.sort_values("received_at", kind="stable").groupby(KEY, as_index=False).tail(1)
    return df.assign(credited=df["wicket_type"].isin(CREDITED))


def r2(num, den):
    if den == 0:
        return None
    return float((Decimal(int(num)) / Decimal(int(den))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_latest_fixture_removes_copies(latest):
    assert not latest.duplicated(KEY).any()


def test_bowler_spells(spark, odd, latest):
    got = jobs.bowler_spells(spark, odd).toPandas()
    f = latest.assign(
        over_num=np.floor(latest["over"]).astype(int),
        legal=(latest["wides"].fillna(0) == 0) & (latest["noballs"].fillna(0) == 0),
        charged=latest["runs_of_bat"] + latest["extras"] - latest["legbyes"] - latest["byes"])
    want = {}
    for (m, i, b), g in f.groupby(["match_id", "innings", "bowler"]):
        spell, prev = 0, None
        for o, og in g.groupby("over_num"):
            if prev is None or o - prev > 2:
                spell += 1
                want[(m, i, b, spell)] = dict(first_over=o, overs=0, balls=0, runs=0, wickets=0)
            s = want[(m, i, b, spell)]
            s["last_over"] = o
            s["overs"] += 1
            s["balls"] += int(og["legal"].sum())
            s["runs"] += int(og["charged"].sum(skipna=True))
            s["wickets"] += int(og["credited"].sum())
            prev = o
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[(r["match_id"], r["innings"], r["bowler"], r["spell_no"])]
        for c in ("first_over", "last_over", "overs", "balls", "runs", "wickets"):
            assert r[c] == w[c], (c, r, w)
        econ = None if r["economy"] is None else float(r["economy"])
        assert econ == r2(w["runs"] * 6, w["balls"])


def test_spells_cover_every_over_once(spark, odd, latest):
    got = jobs.bowler_spells(spark, odd).toPandas()
    overs = latest.assign(o=np.floor(latest["over"])).drop_duplicates(["match_id", "innings", "bowler", "o"])
    assert int(got["overs"].sum()) == len(overs)


def test_dot_ball_pressure(spark, odd, latest):
    got = jobs.dot_ball_pressure(spark, odd, min_dots=3).toPandas()
    f = latest.assign(dot=(latest["runs_of_bat"] == 0) & (latest["extras"] == 0))
    want = {}
    for (_, _, b), g in f.sort_values("ball_seq").groupby(["match_id", "innings", "bowler"]):
        w = want.setdefault(b, dict(balls=0, dots=0, dot_streaks=0, longest_dot_streak=0, pressure_balls=0,
                                    pressure_wickets=0, other_balls=0, other_wickets=0))
        run = 0
        for dot, credited in zip(g["dot"], g["credited"]):
            w["balls"] += 1
            side = "pressure" if run >= 3 else "other"
            w[f"{side}_balls"] += 1
            w[f"{side}_wickets"] += int(credited)
            if dot:
                w["dots"] += 1
                run += 1
            else:
                w["dot_streaks"] += int(run >= 3)
                w["longest_dot_streak"] = max(w["longest_dot_streak"], run)
                run = 0
        w["dot_streaks"] += int(run >= 3)
        w["longest_dot_streak"] = max(w["longest_dot_streak"], run)
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[r["bowler"]]
        for c, v in w.items():
            assert r[c] == v, (c, r, w)
        p = r["pressure_wicket_pct"]
        assert (None if p is None else float(p)) == r2(w["pressure_wickets"] * 100, w["pressure_balls"])


def test_matchup_ratings(spark, odd, latest):
    got = jobs.matchup_ratings(spark, odd, prior_balls=30).toPandas()
    dismissed = latest["credited"] & (latest["player_dismissed"] == latest["striker"])
    pairs = (latest.assign(d=dismissed.fillna(False).astype(int))
             .groupby(["bowler", "striker"], as_index=False)
             .agg(balls=("ball_seq", "size"), runs=("runs_of_bat", "sum"), dismissals=("d", "sum")))
    tot = pairs.groupby("bowler")[["balls", "runs", "dismissals"]].transform("sum")
    rpb, dpb = tot["runs"] / tot["balls"], tot["dismissals"] / tot["balls"]
    pairs["shrunk_strike_rate"] = (pairs["runs"] + 30 * rpb) / (pairs["balls"] + 30) * 100
    pairs["shrunk_dismissals_per_100"] = (pairs["dismissals"] + 30 * dpb) / (pairs["balls"] + 30) * 100
    want = {(r["bowler"], r["striker"]): r for r in pairs.to_dict("records")}
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[(r["bowler"], r["striker"])]
        assert (r["balls"], r["runs"], r["dismissals"]) == (w["balls"], w["runs"], w["dismissals"])
        assert float(r["strike_rate"]) == r2(w["runs"] * 100, w["balls"])
        for c in ("shrunk_strike_rate", "shrunk_dismissals_per_100"):
            assert abs(r[c] - w[c]) <= 0.005 + 1e-9, (c, r, w)


def test_shrinkage_pulls_small_samples_towards_the_bowler(spark, odd):
    got = jobs.matchup_ratings(spark, odd).toPandas()
    raw_gap = (got["strike_rate"].astype(float) - got["bowler_strike_rate"]).abs()
    shrunk_gap = (got["shrunk_strike_rate"] - got["bowler_strike_rate"]).abs()
    assert (shrunk_gap <= raw_gap + 0.01).all()


def test_bowling_pairs(spark, odd, latest):
    got = jobs.bowling_pairs(spark, odd).toPandas()
    f = latest.assign(
        over_num=np.floor(latest["over"]).astype(int),
        legal=(latest["wides"].fillna(0) == 0) & (latest["noballs"].fillna(0) == 0),
        charged=latest["runs_of_bat"] + latest["extras"] - latest["legbyes"] - latest["byes"])
    overs = (f.groupby(["match_id", "innings", "over_num", "bowler"], as_index=False)
             .agg(balls=("legal", "sum"), runs=("charged", lambda s: s.sum(skipna=True)),
                  wickets=("credited", "sum")))
    want = {}
    for (m, _), g in overs.groupby(["match_id", "innings"]):
        g = g[~g.duplicated("over_num", keep=False)].sort_values("over_num")
        prev = None
        cur = None
        for r in g.to_dict("records"):
            link = prev is not None and r["over_num"] == prev["over_num"] + 1 and r["bowler"] != prev["bowler"]
            if link:
                if not (prev.get("link") and prev.get("partner") == r["bowler"]):
                    pair = tuple(sorted((r["bowler"], prev["bowler"])))
                    cur = want.setdefault(pair, dict(stretches=0, matches=set(), overs=0, balls=0, runs=0,
                                                     wickets=0))
                    cur["stretches"] += 1
                    cur["matches"].add(m)
                    for part in (prev, r):
                        cur["overs"] += 1
                        cur["balls"] += int(part["balls"])
                        cur["runs"] += int(part["runs"])
                        cur["wickets"] += int(part["wickets"])
                else:
                    cur["overs"] += 1
                    cur["balls"] += int(r["balls"])
                    cur["runs"] += int(r["runs"])
                    cur["wickets"] += int(r["wickets"])
            r["link"] = link
            r["partner"] = None if prev is None else prev["bowler"]
            prev = r
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[(r["bowler_a"], r["bowler_b"])]
        assert r["matches"] == len(w["matches"])
        for c in ("stretches", "overs", "balls", "runs", "wickets"):
            assert r[c] == w[c], (c, r, w)
        econ = None if r["economy"] is None else float(r["economy"])
        assert econ == r2(w["runs"] * 6, w["balls"])


def test_venue_adjusted_impact(spark, odd, latest):
    got = jobs.venue_adjusted_impact(spark, odd).toPandas()
    f = latest[latest["innings"].isin([1, 2])]
    f = f.assign(over_num=np.floor(f["over"]).astype(int), team=f["runs_of_bat"] + f["extras"],
                 charged=f["runs_of_bat"] + f["extras"] - f["legbyes"] - f["byes"])
    f = f.assign(phase=pd.cut(f["over_num"], [-1, 5, 14, 19], labels=["Powerplay", "Middle", "Death"]).astype(object))
    f = f[f["phase"].notna() & f["venue"].notna()]
    overs = (f.groupby(["match_id", "innings", "venue", "over_num", "bowler", "phase"], as_index=False)
             .agg(team=("team", "sum"), charged=("charged", lambda s: s.sum(skipna=True))))
    per_over = overs.groupby(["venue", "innings", "phase", "match_id", "over_num"], as_index=False)["team"].sum()
    base = per_over.groupby(["venue", "innings", "phase"], as_index=False)["team"].mean()
    j = overs.merge(base.rename(columns={"team": "rate"}), on=["venue", "innings", "phase"])
    want = {}
    for (b, i, p), g in j.groupby(["bowler", "innings", "phase"]):
        n = len(g)
        want[(b, i, p)] = dict(matches=g["match_id"].nunique(), overs_bowled=n, runs_conceded=int(g["charged"].sum()),
                               venue_baseline=g["rate"].sum() / n, impact=(g["rate"].sum() - g["charged"].sum()) / n)
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[(r["bowler"], r["innings"], r["phase"])]
        for c in ("matches", "overs_bowled", "runs_conceded"):
            assert r[c] == w[c], (c, r, w)
        for c in ("venue_baseline", "impact"):
            assert abs(r[c] - w[c]) <= 0.005 + 1e-9, (c, r, w)
        assert float(r["bowler_economy"]) == r2(w["runs_conceded"], w["overs_bowled"])


def test_chase_pressure_swing(spark, odd, latest):
    got = jobs.chase_pressure_swing(spark, odd).toPandas()
    f = latest[latest["innings"] == 2]
    f = f.assign(over_num=np.floor(f["over"]).astype(int), team=f["runs_of_bat"] + f["extras"])
    rates = {}
    for m, g in f.groupby("match_id"):
        per_over = g.groupby("over_num").agg(runs=("team", "sum"), target=("final_or_needed_score", "max"))
        before = 0
        for o, r in per_over.sort_index().iterrows():
            rate = None
            if o < 20 and not pd.isna(r["target"]):
                rate = min(Decimal(str(r2(int(r["target"]) - before, 20 - o))), Decimal(36))
            rates[(m, o)] = rate
            before += int(r["runs"])
    swing = {}
    for (m, o), rate in rates.items():
        nxt = rates.get((m, o + 1))
        swing[(m, o)] = None if rate is None or nxt is None else nxt - rate
    want = {}
    for (m, o, b) in f[["match_id", "over_num", "bowler"]].drop_duplicates().itertuples(index=False):
        w = want.setdefault(b, dict(matches=set(), overs=0, swings=[]))
        w["matches"].add(m)
        w["overs"] += 1
        if swing[(m, o)] is not None:
            w["swings"].append(swing[(m, o)])
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[r["bowler"]]
        assert (r["matches"], r["overs"], r["overs_with_swing"]) == (len(w["matches"]), w["overs"], len(w["swings"]))
        if w["swings"]:
            total = sum(w["swings"])
            assert r["total_swing"] == total
            mean = (total / len(w["swings"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert r["mean_swing"] == mean
        else:
            assert r["total_swing"] is None and r["mean_swing"] is None
