"""Laws of the feed jobs: upserts, the incremental refresh and the streams.

Each law is checked on the small tables, against the plain batch job over the
whole feed as the brute-force answer.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lengthball import jobs
from lengthball.plans import clean
from lengthball.sources import matches
from lengthball.sources.matches import MatchTables, parts_for
from lengthball.sources.readers import load_inputs
from lengthball.sources.tables import TableStore
from lengthball.streaming import feed
from tests.conftest import assert_same_rows, data_dir


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _by_year(deliveries):
    years = sorted(r[0] for r in deliveries.select(F.year("received_at")).distinct().collect())
    return [(str(y), deliveries.filter(F.year("received_at") == y)) for y in years]


def _clean_tables(root, parts):
    return MatchTables(root, {"deliveries": clean.upsert}, parts)


def test_upsert_keeps_latest_version_of_every_delivery(spark, scratch):
    d = load_inputs(spark, data_dir("odd")).deliveries
    tables = _clean_tables(os.path.join(scratch, "clean"), 8)
    batches = _by_year(d)
    # Newest first, and the first two once more.
    for batch_id, batch in [*reversed(batches), *batches[:2]]:
        tables.add(batch, batch_id)
    got = tables.table(spark, "deliveries")
    key = ["match_id", "innings", "ball_seq"]
    latest = d.groupBy(*key).agg(F.max("received_at").alias("received_at"))
    want = d.join(latest, [*key, "received_at"]).dropDuplicates()
    assert got.count() == got.select(*key).distinct().count()
    assert_same_rows(got, _rows(want.select(*d.columns)))


def test_a_small_batch_leaves_other_partitions_alone(spark, scratch):
    d = load_inputs(spark, data_dir("sf0.001")).deliveries
    tables = _clean_tables(os.path.join(scratch, "clean"), 16)
    tables.add(d, "all")
    files = lambda: {os.path.join(at, f) for at, _, names in os.walk(os.path.join(scratch, "clean", "deliveries")) for f in names if f.startswith("part-")}
    before, match = files(), d.first().match_id
    tables.add(d.where(F.col("match_id") == match), "one match")
    after = files()
    assert len({os.path.dirname(f) for f in before - after}) == len({os.path.dirname(f) for f in after - before}) == 1
    assert tables.table(spark, "deliveries").count() == clean.upsert(d).count()


def _written_plans(monkeypatch, capsys, job):
    """The plan that writes each table by match, while ``job`` runs; a task gets a few matches only."""
    plans, write = {}, MatchTables._write

    def explained(self, placed, name, *by):
        capsys.readouterr()
        placed.explain()
        plans[name] = capsys.readouterr().out
        write(self, placed, name, *by)
    monkeypatch.setattr(MatchTables, "_write", explained)
    monkeypatch.setattr(matches, "SHARE_BYTES", 4096)
    return job(), plans


def test_the_clean_table_shuffles_stored_rows_once(spark, scratch, monkeypatch, capsys):
    folder = data_dir("sf0.001")
    got, plans = _written_plans(monkeypatch, capsys, lambda: jobs.upsert_deliveries(spark, folder, state=os.path.join(scratch, "clean")))
    assert plans["deliveries"].count("Exchange") == 1 and plans["deliveries"].count("Sort ") == 1
    assert_same_rows(got, _rows(clean.upsert(load_inputs(spark, folder).deliveries)))


def test_the_streamed_clean_table_shuffles_stored_rows_once(spark, scratch, monkeypatch, capsys):
    folder = data_dir("sf0.001")
    got, plans = _written_plans(monkeypatch, capsys, lambda: jobs.stream_upsert_deliveries(spark, folder, state=os.path.join(scratch, "clean")))
    assert plans["deliveries"].count("Exchange") == 1 and plans["deliveries"].count("Sort ") == 1
    assert_same_rows(got, _rows(clean.upsert(load_inputs(spark, folder).deliveries)))


def test_a_refresh_writes_the_enriched_feed_once(spark, scratch, monkeypatch, capsys):
    folder, at = data_dir("sf0.001"), lambda name: os.path.join(scratch, name)
    got, plans = _written_plans(monkeypatch, capsys, lambda: jobs.incremental_ratings_refresh(spark, folder, state=at("state"), tables=at("tables")))
    assert set(plans) == {"arrivals", "facts", "first_innings", "wicket_values"}  # the enriched feed is only published
    assert_same_rows(got, _rows(jobs.build_bowler_ratings(spark, folder, tables=at("full"))))
    assert_same_rows(TableStore(at("tables")).read(spark, "enriched_deliveries"), _rows(TableStore(at("full")).read(spark, "enriched_deliveries")))


def test_quarantine_places_each_row_once(spark, scratch):
    d = load_inputs(spark, data_dir("odd")).deliveries
    store = TableStore(os.path.join(scratch, "tables"))
    out = clean.quarantine(d, store)
    clean_rows = store.read(spark, "clean_deliveries").count()
    held = store.read(spark, "quarantined_deliveries")
    assert clean_rows + held.count() == d.count() == out.count()
    assert held.filter(F.size("reasons") == 0).count() == 0


def _feed_folder(spark, scratch, folder):
    """The feed rewritten as one file per arrival year, as a live feed would land."""
    d = load_inputs(spark, folder).deliveries
    out = os.path.join(scratch, "feed")
    for year, batch in _by_year(d):
        batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"y={year}"))
    return out


def test_stream_scorecard_matches_batch_scorecard(spark, scratch):
    folder = data_dir("sf0.001")
    stream = feed.feed_stream(spark, _feed_folder(spark, scratch, folder) + "/*/", max_bytes=1)
    got = feed.stream_scorecard(stream, os.path.join(scratch, "card"))
    want = jobs.match_scorecard(spark, folder)
    assert_same_rows(got.select(*want.columns), _rows(want))


def test_a_stopped_stream_goes_on_without_lost_or_doubled_rows(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    files, root = _feed_folder(spark, scratch, folder) + "/*/", os.path.join(scratch, "card")
    put, calls = MatchTables._put, []

    def stopped(self, rows, name, *by):
        calls.append(name)
        if len(calls) == 4:  # the second batch has arrived, but its matches aren't worked out yet
            raise RuntimeError("stopped")
        put(self, rows, name, *by)

    monkeypatch.setattr(MatchTables, "_put", stopped)
    with pytest.raises(Exception, match="stopped"):
        feed.stream_scorecard(feed.feed_stream(spark, files, max_bytes=1), root)
    monkeypatch.setattr(MatchTables, "_put", put)
    for _ in range(2):  # the second run finds nothing new
        got = feed.stream_scorecard(feed.feed_stream(spark, files, max_bytes=1), root)
        assert_same_rows(got, _rows(jobs.match_scorecard(spark, folder)))


def test_partitions_grow_with_the_feed(spark):
    path = os.path.join(data_dir("sf0.001"), "deliveries.parquet")
    assert parts_for(spark, path) == 16 and parts_for(spark, path + "-missing") == 16
    assert parts_for(spark, path, part_bytes=os.path.getsize(path) // 3, fewest=2) == 4


def test_collapses_raise_one_alert(spark, scratch):
    want, d = set(), load_inputs(spark, data_dir("odd")).deliveries
    latest = {(r.match_id, r.innings, r.ball_seq): r for r in sorted(d.collect(), key=lambda r: r.received_at)}
    fell: dict = {}
    for key in sorted(latest):
        if latest[key].wicket_type not in (None, "retired hurt"):
            fell.setdefault(key[:2], []).append(key[2])
    for innings, balls in fell.items():
        critical = [k >= 2 and balls[k] - balls[k - 2] <= 11 for k in range(len(balls))]
        want |= {(*innings, balls[k], latest[(*innings, balls[k])].batting_team, balls[k - 2], k + 1)
                 for k in range(len(balls)) if critical[k] and not critical[k - 1]}
    files = _feed_folder(spark, scratch, data_dir("odd"))
    got = feed.stream_collapse_alerts(feed.feed_stream(spark, files + "/*/", max_bytes=1 << 18), os.path.join(scratch, "alerts")).collect()
    assert want and len(got) == len(want)
    assert {(r.match_id, r.innings, r.ball_seq, r.batting_team, r.first_ball_seq, r.wickets_lost) for r in got} == want


STREAM_CASES = [
    ("stream_upsert_deliveries", "clean_sql", "UPSERT_DELIVERIES_SQL"),
    ("stream_match_scorecard", "audits_sql", "MATCH_SCORECARD_SQL"),
    ("stream_phase_impact", None, "SELECT * FROM phase_impacts"),
    ("stream_enrich_deliveries", "expected_sql", "ENRICH_DELIVERIES_SQL"),
]


def test_stream_jobs_end_equal_to_sql(spark, scratch):
    import importlib

    from tests.conftest import duck
    folder = data_dir("sf0.01")
    con = duck(folder)
    for name, module, constant in STREAM_CASES:
        sql = getattr(importlib.import_module(f"lengthball.plans.{module}"), constant) if module else constant
        want = con.execute(sql).fetchdf().to_dict("records")
        got = getattr(jobs, name)(spark, folder, state=os.path.join(scratch, name))
        assert_same_rows(got, want)


def test_feed_files_that_arrive_later_are_applied(spark, scratch):
    source, folder = data_dir("sf0.001"), os.path.join(scratch, "growing")
    d = load_inputs(spark, source).deliveries
    for name in ("batter_averages", "venue_details"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    state, tables = os.path.join(scratch, "state"), os.path.join(scratch, "tables")
    for part in (d.where("false"), d.where("innings = 2"), d.where("innings <> 2")):
        part.write.mode("append").parquet(os.path.join(folder, "deliveries.parquet"))
        clean_rows = jobs.upsert_deliveries(spark, folder, state=os.path.join(scratch, "upsert"))
        ranked = jobs.incremental_ratings_refresh(spark, folder, state=state, tables=tables)
        assert (clean_rows.count() == 0) == part.isEmpty() and (not part.isEmpty() or ranked.count() == 0)
    assert_same_rows(clean_rows, _rows(clean.upsert(d)))
    full = os.path.join(scratch, "full")
    assert_same_rows(ranked, _rows(jobs.build_bowler_ratings(spark, source, tables=full)))
    for name in ("enriched_deliveries", "wicket_values", "first_innings_economy", "phase_impact"):
        assert_same_rows(TableStore(tables).read(spark, name), _rows(TableStore(full).read(spark, name)))
