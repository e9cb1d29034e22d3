"""Ranking history, redrawn rankings, form, expected wicket value and name suggestions against plain recomputation."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lengthball import jobs
from lengthball.functions.names import fold_text
from lengthball.plans import audits
from lengthball.plans.history import ranking_confidence, redraws
from lengthball.plans.ranking import ZSCORE_COLUMNS, Ratings
from lengthball.sources.readers import load_inputs
from lengthball.sources.tables import Database
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_each_snapshot_is_the_ranking_of_the_feed_up_to_then(spark, odd):
    i = load_inputs(spark, odd)
    got = defaultdict(dict)
    for r in _rows(jobs.ranking_history(spark, odd, database="history_test")):
        got[r["as_of_season"]][r["bowler"]] = r
    seasons = sorted(r[0] for r in i.deliveries.select("season").distinct().collect())
    for season in (seasons[1], seasons[-1]):
        want = _rows(Ratings(i.deliveries.where(F.col("season") <= season), i.batters, i.venues).zscore_ranking)
        assert set(got[season]) == {w["bowler"] for w in want}
        scores = [w["combined_z_score"] for w in want if w["combined_z_score"] is not None]
        for w in want:
            r = got[season][w["bowler"]]
            assert [r[c] for c in ("total_matches", "total_overs", "total_wickets")] == [
                w[c] for c in ("total_matches", "total_overs", "total_wickets")]
            assert r["combined_z_score"] == pytest.approx(w["combined_z_score"], abs=0.0100001)
            assert abs(r["rank"] - 1 - sum(s > w["combined_z_score"] for s in scores)) <= 1
            before = got[seasons[seasons.index(season) - 1]].get(w["bowler"])
            assert r["previous_rank"] == (before["rank"] if before else None)


def test_redraws_pick_as_many_matches_as_there_are(spark):
    matches = spark.range(300).select((F.col("id") % 100).alias("match_id"))
    drawn = _rows(redraws(matches, 50))
    assert set(Counter(r["redraw"] for r in drawn).values()) == {100}
    assert len({(r["redraw"], r["copy"]) for r in drawn}) == len(drawn) == 5000
    times = Counter(r["match_id"] for r in drawn)
    assert set(times) == set(range(100)) and max(times.values()) < 90
    # About 1/e of the matches are missing from a sample.
    seen = len({(r["redraw"], r["match_id"]) for r in drawn})
    assert 0.6 < seen / 5000 < 0.67


def test_confidence_covers_the_ranking(spark, odd):
    r = jobs.ratings(spark, odd)
    got = {x["bowler"]: x for x in _rows(ranking_confidence(r, 40))}
    want = {x["bowler"]: x["combined_z_score"] for x in _rows(r.zscore_ranking)}
    assert {b: x["combined_z_score"] for b, x in got.items()} == want
    often = [x for x in got.values() if x["ranked_share"] >= 0.5]
    assert often and all(0 <= x["ranked_share"] <= 1 for x in got.values())
    assert all(x["score_low"] <= x["score_high"] for x in often)
    inside = sum(x["score_low"] - 0.5 <= x["combined_z_score"] <= x["score_high"] + 0.5 for x in often)
    assert inside >= 0.8 * len(often)


def test_form_counts_earlier_matches_only(spark, odd):
    log = defaultdict(list)
    for r in _rows(jobs.bowler_match_log(spark, odd)):
        log[r["bowler"], r["match_id"]].append((r["rating"], r["overs"]))
    starts = dict(load_inputs(spark, odd).deliveries.groupBy("match_id").agg(F.min("ball_time")).collect())
    got = {(r["bowler"], r["match_id"]): r for r in _rows(jobs.bowler_form_index(spark, odd))}
    assert set(got) == set(log)
    earlier = defaultdict(list)
    for bowler, match in sorted(got, key=lambda k: (starts[k[1]], k[1])):
        r = got[bowler, match]
        rated = [(float(x), o) for x, o in log[bowler, match] if x is not None]
        rating = sum(x * o for x, o in rated) / sum(o for _, o in rated) if rated else None
        assert (r["rating"] is None) == (rating is None) and (rating is None or abs(float(r["rating"]) - rating) < 0.00501)
        past = earlier[bowler][::-1]
        assert r["earlier_matches"] == len(past)
        if past:
            form = sum(x * 0.8 ** k for k, x in enumerate(past)) / sum(0.8 ** k for k in range(len(past)))
            assert abs(float(r["form"]) - form) < 0.00501
        else:
            assert r["form"] is None
        if r["rating"] is not None:
            earlier[bowler].append(float(r["rating"]))


def test_form_without_decay_is_a_plain_mean(spark, odd):
    rows = sorted(_rows(jobs.bowler_form_index(spark, odd, decay=1.0)), key=lambda r: (r["match_start"], r["match_id"]))
    earlier = defaultdict(list)
    for r in rows:
        past = earlier[r["bowler"]]
        assert (r["form"] is None) == (not past) and (not past or abs(float(r["form"]) - sum(past) / len(past)) < 0.00501)
        past += [] if r["rating"] is None else [float(r["rating"])]


def test_wicket_value_above_expected(spark, odd):
    overs, value = Counter(), Counter()
    for r in _rows(jobs.phase_impact(spark, odd)):
        if r["phase"] is not None:
            overs[r["bowler"], r["innings"], r["phase"]] += r["overs_bowled"]
    for r in _rows(jobs.wicket_values(spark, odd)):
        if r["phase"] is not None and r["player_dismissed"] is not None and r["innings"] in (1, 2):
            value[r["bowler"], r["innings"], r["phase"]] += float(r["wicket_value"])
    of_cell = lambda counts, cell: sum(v for k, v in counts.items() if k[1:] == cell)
    rate = {cell: of_cell(value, cell) / of_cell(overs, cell) for cell in {k[1:] for k in overs}}
    got = {r["bowler"]: r for r in _rows(jobs.wicket_value_above_expected(spark, odd))}
    assert set(got) == {k[0] for k in overs}
    for bowler, r in got.items():
        cells = [k for k in overs if k[0] == bowler]
        taken, expected = sum(value[k] for k in cells), sum(overs[k] * rate[k[1:]] for k in cells)
        assert r["overs"] == sum(overs[k] for k in cells) and float(r["wicket_value"]) == pytest.approx(taken)
        assert abs(float(r["expected_value"]) - expected) < 0.00501
        assert abs(float(r["surplus"]) - (taken - expected)) < 0.00501
        assert abs(float(r["surplus_per_over"]) - (taken - expected) / r["overs"]) < 0.00501


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_are_the_nearest_names(spark):
    # Names made up for the test.
    gone = ["Ana Boro", "ANA  Bóro", "Zed", "É", "", "Tomas Velik", "Unheard Of"]
    listed = ["Ana Boru", "Ana Bora", "Anna Boro", "Zedd", "e ", "X", "Tomas Velik ", "Tomas Velikk"]
    feed = spark.createDataFrame([(n, kind) for n in gone for kind in ("caught", "bowled", "runout")],
                                 "player_dismissed string, wicket_type string")
    batters = spark.createDataFrame([(n, 1.0) for n in listed + listed[:2]], "Player string, Average double")
    got = {(r["player_dismissed"], r["suggestion"], r["distance"], r["wickets"])
           for r in _rows(audits.suggest_batter_matches(feed, batters))}
    want = set()
    for name in gone:
        far = {p: _edits(fold_text(name, True), fold_text(p, True)) for p in listed}
        best = min(far.values())
        want |= {(name, p, d, 2) for p, d in far.items() if d == best} if best <= 2 else {(name, None, None, 2)}
    assert got == want


def test_database_tables_are_read_by_name_and_replaced(spark, scratch, odd):
    other = Database("ratings_test", os.path.join(scratch, "other"))
    other.publish(spark.range(3), "someone_elses")
    for _ in range(2):
        counts = {r["table_name"]: r["row_count"] for r in _rows(jobs.publish_ratings_database(spark, odd, "ratings_test"))}
    assert len(counts) == 13 and spark.table("ratings_test.someone_elses").count() == 3
    assert counts["deliveries"] == counts["enriched_deliveries"] == load_inputs(spark, odd).deliveries.count()
    assert_same_rows(spark.table("ratings_test.zscore_ranking").select(*ZSCORE_COLUMNS), _rows(jobs.zscore_ranking(spark, odd)))


def test_a_declared_table_takes_columns_by_position(spark, scratch):
    store = Database("declared_test", os.path.join(scratch, "db"))
    rows = spark.createDataFrame([("7", 2.5), (None, None)], "b string, a double")
    for _ in range(2):
        got = store.fill(rows, "t", StructType.fromDDL("a int, b decimal(5,2)"))
    assert got.dtypes == [("a", "int"), ("b", "decimal(5,2)")]
    assert {(a, b if b is None else float(b)) for a, b in got.collect()} == {(7, 2.5), (None, None)}
