"""Plan shapes that the scale of the jobs depends on, read from ``explain``."""

from __future__ import annotations

from pyspark.sql import functions as F

from lengthball import jobs
from lengthball.functions.exact import exact_r2, from_hundredths, hundredths
from lengthball.operators.lookup import with_surface
from lengthball.plans import audits, clean, dominance, enrich, history, models, opponents, ranking, snapshots
from lengthball.sources.readers import load_inputs
from lengthball.sources.tables import TableStore


def test_latest_version_limits_before_the_shuffle_and_keeps_pushdown(spark, sf001, capsys):
    d = spark.read.parquet(f"{sf001}/deliveries.parquet")
    clean.upsert(d).select("match_id", "bowler").filter("innings = 2").explain()
    plan = capsys.readouterr().out
    # Copies collapse in each input split before the exchange.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.index("Partial") > plan.index("Exchange")
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    # The scan reads only the key, version and selected columns, with the key filter pushed down.
    assert "venue" not in scan and "striker" not in scan
    assert "EqualTo(innings,2)" in scan


def test_bowling_pairs_windows_reuse_one_partitioning(spark, sf001, capsys):
    from lengthball.plans import pressure
    d = spark.read.parquet(f"{sf001}/deliveries.parquet")
    pressure.bowling_pairs(d).explain()
    plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    lines = plan.splitlines()
    by_innings = next(i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line)
    # Between the final pair aggregation's exchanges and the repartition by innings,
    # the windows and the stretch aggregation add no exchange of their own.
    between = [line for line in lines[:by_innings] if "Exchange" in line]
    assert all("bowler_a" in line for line in between), between


def test_shortened_names_dont_pass_through_the_driver(spark, sf001, capsys):
    i = load_inputs(spark, sf001)
    audits.suggest_batter_matches(i.deliveries, i.batters).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "_key" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def _stored_plans(monkeypatch, capsys, module, label, job):
    """The plans of the stages named ``label`` that ``module`` stores while ``job`` runs."""
    plans, store = [], module.materialize

    def storing(df, name="stage"):
        if name == label:
            capsys.readouterr()
            df.explain()
            plans.append(capsys.readouterr().out)
        return store(df, name)
    monkeypatch.setattr(module, "materialize", storing)
    job()
    assert plans
    return plans


def test_no_row_is_shuffled_per_redraw(spark, sf001, monkeypatch, capsys):
    job = lambda: history.ranking_confidence(jobs.ratings(spark, sf001), 5)
    redrawn = [p for p in _stored_plans(monkeypatch, capsys, ranking, "qualified", job) if "posexplode" in p]
    exchanges = [line for plan in redrawn for line in plan.splitlines() if "Exchange hashpartitioning(redraw" in line]
    # Only the sums of a bowler's phases are put together across tasks.
    assert redrawn and not any("phase" in line for line in exchanges), exchanges


def test_steps_of_the_walk_move_scores_only(spark, sf001, monkeypatch, capsys):
    for plan in _stored_plans(monkeypatch, capsys, dominance, "scores", lambda: jobs.dominance_rank(spark, sf001)):
        assert "InMemoryTableScan" in plan and "Broadcast" not in plan


def test_steps_of_adjusted_rates_send_no_players_to_the_driver(spark, sf001, monkeypatch, capsys):
    for plan in _stored_plans(monkeypatch, capsys, opponents, "changes", lambda: jobs.opponent_adjusted_rates(spark, sf001)):
        assert "InMemoryTableScan" in plan and "Broadcast" not in plan


def test_no_over_is_shuffled_by_bowler_for_each_season(spark, sf001, monkeypatch, capsys):
    job = lambda: jobs.ranking_history(spark, sf001, database="plan_test")
    for plan in _stored_plans(monkeypatch, capsys, ranking, "qualified", job):
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(as_of_season" in line]
        assert exchanges and not any("bowler" in line and "over_num" in line for line in exchanges), exchanges


def test_versions_hold_only_what_ratings_use(spark, sf001, monkeypatch, capsys):
    for plan in _stored_plans(monkeypatch, capsys, snapshots, "versions", lambda: jobs.ratings_as_of(spark, sf001)):
        assert "runs_of_bat" in plan and "batting_team" not in plan and "striker" not in plan


def test_overs_of_versions_are_shuffled_by_match_alone(spark, sf001, monkeypatch, capsys):
    for plan in _stored_plans(monkeypatch, capsys, snapshots, "version-totals", lambda: jobs.ratings_as_of(spark, sf001)):
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert any("(match_id" in line for line in exchanges) and not any("over_num" in line for line in exchanges), exchanges


def test_phases_of_a_bowler_are_stored_together(spark, sf001, monkeypatch, capsys):
    for plan in _stored_plans(monkeypatch, capsys, ranking, "phase-impact", lambda: jobs.ratings_as_of(spark, sf001)):
        last = next(line for line in plan.splitlines() if "Exchange" in line)
        assert "hashpartitioning(bowler" in last and "phase" not in last, last


def test_scorecard_sorts_no_deliveries(spark, sf001, capsys):
    audits.match_scorecard(load_inputs(spark, sf001).deliveries).explain()
    lines = capsys.readouterr().out.splitlines()
    below = lines[max(i for i, line in enumerate(lines) if "Exchange" in line):]
    assert any("HashAggregate" in line for line in below) and not any("Sort" in line for line in below), below


def test_rates_of_deliveries_need_no_wide_decimals(spark, sf001, capsys):
    d = load_inputs(spark, sf001).deliveries.where("innings = 1").withColumn("pitch_surface_type", F.lit("clay"))
    enrich.over_facts(d).explain()
    assert "decimal(38,0)" not in capsys.readouterr().out


def test_match_state_reaches_deliveries_ready_made(spark, sf001, capsys):
    i = load_inputs(spark, sf001)
    enrich.enrich_deliveries(i.deliveries, i.venues).explain()
    plan = capsys.readouterr().out
    above = plan[:plan.index("Join")]
    assert "Union" in above and "decimal(38,0)" not in above


def test_match_state_is_looked_up_without_sorting_deliveries(spark, sf001, capsys):
    i = load_inputs(spark, sf001)
    enrich.enrich_deliveries(i.deliveries, i.venues).explain()
    state = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "_over_num" in line]
    assert state and all("ShuffledHashJoin" in line for line in state), state


def test_published_ratings_work_out_chases_once(spark, sf001, scratch, monkeypatch):
    stored, store = [], ranking.materialize
    monkeypatch.setattr(ranking, "materialize", lambda df, name="stage": stored.append(name) or store(df, name))
    jobs.build_bowler_ratings(spark, sf001, tables=scratch)
    assert stored.count("chase") == 1


def _enriched_plan(monkeypatch, job):
    """The plan that publishes the enriched feed while ``job`` runs."""
    plans, publish = [], TableStore.publish

    def publishing(self, df, name, *by):
        if name == "enriched_deliveries":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish(self, df, name, *by)
    monkeypatch.setattr(TableStore, "publish", publishing)
    job()
    return plans[0]


def test_a_refresh_works_out_chases_once(spark, sf001, scratch, monkeypatch):
    plan = _enriched_plan(monkeypatch, lambda: jobs.incremental_ratings_refresh(spark, sf001, state=f"{scratch}/state", tables=f"{scratch}/tables"))
    assert "Join" in plan and "Window" not in plan


def test_published_match_state_takes_no_scan_of_the_feed(spark, sf001, scratch, monkeypatch):
    plan = _enriched_plan(monkeypatch, lambda: jobs.build_bowler_ratings(spark, sf001, tables=scratch))
    # The deliveries of chases and all others.
    assert len([line for line in plan.splitlines() if "FileScan" in line and "runs_of_bat" in line]) == 2


def test_match_state_from_stored_chases_keeps_deliveries_with_gaps(spark, sf001):
    i = load_inputs(spark, sf001)
    gap = lambda column, every: F.when(F.col("ball_seq") % every != 0, F.col(column))
    d = i.deliveries.withColumns({c: gap(c, n) for c, n in (
        ("match_id", 17), ("over", 7), ("bowler", 5), ("innings", 19), ("extras", 11), ("final_or_needed_score", 3))})
    d = d.unionByName(d.where("match_no % 3 = 0"))
    chases = enrich.bowler_chase(enrich.over_facts(with_surface(d, i.venues)), unplaced=True)
    own, looked_up = enrich.enrich_deliveries(d, i.venues), enrich.enrich_deliveries(d, i.venues, chase_overs=chases)
    assert own.where("over IS NULL AND bowler_runs_this_over IS NOT NULL").count() > 0
    assert own.exceptAll(looked_up).isEmpty() and looked_up.exceptAll(own).isEmpty()


def test_innings_are_shuffled_once_for_the_state_before_each_ball(spark, sf001, capsys):
    i = load_inputs(spark, sf001)
    models.delivery_features(i.deliveries, i.venues).explain()
    lines = capsys.readouterr().out.splitlines()
    assert len([line for line in lines if "Exchange hashpartitioning(match_id" in line]) == 1
    assert not any("Join" in line and "ball_seq" in line for line in lines)


def test_hundredths_equal_the_exact_quotient(spark):
    pairs = spark.range(-700, 701).selectExpr("cast(id AS int) AS n").crossJoin(spark.range(-21, 22).selectExpr("cast(id AS int) AS d"))
    pairs = pairs.unionByName(spark.createDataFrame([(None, 3), (3, None), (2**31 - 1, 20), (-2**31, 7)], "n int, d int"))
    quick, exact = from_hundredths(hundredths(F.col("n"), F.col("d")), "decimal(18,2)"), exact_r2(F.col("n"), F.col("d"), "decimal(18,2)")
    assert pairs.where(~quick.eqNullSafe(exact)).isEmpty()
