"""Reports and audits without SQL against brute-force pandas over the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys, so these checks
exercise the edge rules (NULL parts, exact name comparison, copies).
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from lengthball import jobs
from tests.conftest import data_dir

CREDITED = {"caught", "bowled", "lbw", "stumped"}


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def feed(odd):
    df = pd.read_parquet(f"{odd}/deliveries.parquet")
    return df.astype({c: object for c in df.columns if isinstance(df[c].dtype, pd.CategoricalDtype)})


def r2(num, den):
    if den == 0 or num is None:
        return None
    return float((Decimal(int(num)) / Decimal(int(den))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def as_records(df, key):
    return {tuple(r[k] for k in key): r for r in df.to_dict("records")}


def test_exact_duplicates_account_for_every_copy(spark, odd, feed):
    got = jobs.exact_duplicate_deliveries(spark, odd).toPandas()
    distinct = len(feed.astype(str).drop_duplicates())
    assert int((got["copies"] - 1).sum()) == len(feed) - distinct
    assert (got["copies"] > 1).all()


def test_shared_overs(spark, odd, feed):
    got = as_records(jobs.shared_overs(spark, odd).toPandas(), ["match_id", "innings", "over_num"])
    f = feed.assign(over_num=np.floor(feed["over"]).astype("Int64"))
    want = {}
    for k, g in f.groupby(["match_id", "innings", "over_num"], dropna=False):
        names = sorted(set(g["bowler"].dropna()))
        if len(names) > 1:
            want[tuple(int(x) for x in k)] = (names, len(g))
    assert set(got) == set(want)
    for k, (names, n) in want.items():
        assert list(got[k]["bowlers"]) == names and got[k]["deliveries"] == n


def test_bowling_figures(spark, odd, feed):
    got = as_records(jobs.bowling_figures(spark, odd).toPandas(), ["match_id", "innings", "bowler"])
    want = {}
    for (m, i, b), g in feed.groupby(["match_id", "innings", "bowler"], dropna=False):
        legal = ((g["wides"].fillna(0) == 0) & (g["noballs"].fillna(0) == 0)).sum()
        parts = g[["runs_of_bat", "extras", "legbyes", "byes"]].dropna()
        runs = None if parts.empty else int((parts.runs_of_bat + parts.extras - parts.legbyes - parts.byes).sum())
        wkts = int(g["wicket_type"].isin(CREDITED).sum())
        dots = int(((g["runs_of_bat"] == 0) & (g["extras"] == 0)).sum())
        want[(m, i, b)] = (int(legal), runs, wkts, dots, r2(None if runs is None else 6 * runs, legal))
    assert set(got) == set(want)
    for k, (balls, runs, wkts, dots, econ) in want.items():
        r = got[k]
        econ_got = None if r["economy"] is None or pd.isna(r["economy"]) else float(r["economy"])
        assert (r["balls"], r["wickets"], r["dots"]) == (balls, wkts, dots), k
        assert (None if pd.isna(r["runs"]) else int(r["runs"])) == runs, k
        assert econ_got == econ, k


def test_bowler_batter_matchups(spark, odd, feed):
    got = as_records(jobs.bowler_batter_matchups(spark, odd).toPandas(), ["bowler", "striker"])
    want = {}
    for (b, s), g in feed.groupby(["bowler", "striker"], dropna=False):
        runs = int(g["runs_of_bat"].sum())
        dots = int(((g["runs_of_bat"] == 0) & (g["extras"] == 0)).sum())
        outs = int((g["wicket_type"].isin(CREDITED) & (g["player_dismissed"] == s)).sum())
        want[(b, s)] = (len(g), runs, dots, outs, r2(100 * runs, len(g)))
    assert set(got) == set(want)
    for k, (balls, runs, dots, outs, sr) in want.items():
        r = got[k]
        assert (r["balls"], r["runs"], r["dots"], r["dismissals"]) == (balls, runs, dots, outs), k
        assert float(r["strike_rate"]) == sr, k


def test_approx_distinct_victims_within_bound(spark, odd, feed):
    got = as_records(jobs.approx_distinct_victims(spark, odd).toPandas(), ["bowler"])
    w = feed[feed["wicket_type"].isin(CREDITED) & feed["player_dismissed"].notna()]
    exact = w.groupby("bowler").agg(wickets=("player_dismissed", "size"), victims=("player_dismissed", "nunique"))
    assert set(got) == {(b,) for b in exact.index}
    close = 0
    for b, row in exact.iterrows():
        r = got[(b,)]
        assert r["wickets"] == row["wickets"] and r["victims"] <= r["wickets"]
        close += abs(r["victims"] - row["victims"]) <= max(1, 0.05 * row["victims"])
    assert close >= 0.95 * len(exact)


def test_archetype_clusters_match_plain_lloyd(spark):
    folder = data_dir("sf0.01")
    ranked = jobs.zscore_ranking(spark, folder).toPandas().dropna(subset=["z_economy", "z_wicket"])
    pts = ranked[["z_economy", "z_wicket"]].to_numpy(dtype=float)
    centres = np.array([[-1.0, -1.0], [-1.0, 1.0], [1.0, -1.0], [1.0, 1.0]])
    assign = None
    for _ in range(100):
        new = np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
        for c in range(4):
            if (new == c).any():
                centres[c] = pts[new == c].mean(axis=0)
        if assign is not None and (new == assign).all():
            break
        assign = new
    got = jobs.bowler_archetype_clusters(spark, folder).toPandas().set_index("bowler")
    for bowler, c in zip(ranked["bowler"], assign):
        r = got.loc[bowler]
        assert r["cluster"] == c
        assert abs(r["centre_economy"] - centres[c][0]) < 1e-9 and abs(r["centre_wicket"] - centres[c][1]) < 1e-9


def test_phase_specialists(spark, odd):
    got = jobs.phase_specialists(spark, odd, min_overs=5).toPandas()
    rows = jobs.phase_impact(spark, odd).toPandas()
    rows = rows[rows["phase"].notna()]
    order = {"Death": 0, "Middle": 1, "Powerplay": 2}
    want = {}
    for b, g in rows.groupby("bowler"):
        phases = {}
        for p, pg in g.groupby("phase"):
            overs = int(pg["overs_bowled"].sum())
            w = sum(int(round(float(i) * 100)) * int(o) for i, o in zip(pg["impact"], pg["overs_bowled"]) if i is not None)
            has = any(i is not None for i in pg["impact"])
            phases[p] = (overs, w if has else None)
        imp = {p: (None if w is None else r2(w, o * 100)) for p, (o, w) in phases.items()}
        if len(phases) != 3 or any(o < 5 or imp[p] is None for p, (o, _) in phases.items()):
            continue
        best = sorted(phases, key=lambda p: (-imp[p], order[p]))[0]
        oo = sum(o for p, (o, _) in phases.items() if p != best)
        ow = sum(w for p, (_, w) in phases.items() if p != best)
        other = r2(ow, oo * 100)
        want[b] = (best, phases[best][0], imp[best], oo, other, round(imp[best] - other, 2))
    assert len(got) == len(want)
    for r in got.to_dict("records"):
        w = want[r["bowler"]]
        g = (r["phase"], r["phase_overs"], float(r["phase_impact"]), r["other_overs"], float(r["other_impact"]),
             float(r["margin"]))
        assert g == w, (r, w)
