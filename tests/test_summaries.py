"""Summaries of drills, plans and signals against SQL, and written cases of execution plans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from opslens.jobs import drills, monitoring
from opslens.operators import contention, plan_captures, summaries, summaries_sql
from opslens.operators.drills import max_in_windows
from opslens.plans.documents import plan_windows
from opslens.sources import SCHEMAS
from tests.conftest import assert_same_as_sql
from tests.test_live_drills import at, plan, plan_table

JOBS = {
    "plan_changes": drills.plan_changes, "drill_plan_costs": drills.drill_plan_costs, "drill_reports": drills.drill_reports,
    "health_timeline": monitoring.health_timeline, "table_lock_contention": monitoring.table_lock_contention,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_summaries_match_sql(spark, data_root, name, folder):
    assert_same_as_sql(JOBS[name](spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", getattr(summaries_sql, f"{name.upper()}_SQL"))


def test_only_steps_make_another_plan(spark):
    """Costs, details and line ends change in made-up captures that are hours apart; only real switches are found."""
    scan, index = "Sort  (cost=1.0..{} rows=1)\n  ->  Seq Scan on t  (cost=0.0..9.0 rows=1)", "Sort  (cost=1.0..{} rows=1)\n  ->  Index Scan on t  (cost=0.0..1.0 rows=1)"
    plans = [
        (1, 0, scan.format(10)), (2, 500, scan.format(30).replace("\n", "\r\n") + "\r\n  Filter: (a > 1)"), (3, 1500, "ERROR: canceled"),
        (4, 1500, None), (5, 1500, index.format(0)), (6, 1500, scan.format(12.5)), (6, 1500, scan.format(12.5)), (7, 1600, scan.format(13)),
        (8, 1700, "  (cost=a..b \n" + index.format(1)), (9, 1800, scan.replace("  ->", "->").format(14)),
    ]
    captures = spark.createDataFrame([(i, "r", at(m), "q", p) for i, m, p in plans], SCHEMAS["explain_captures"])
    got = {r["capture_id"]: r for r in plan_captures.plan_changes(captures).collect()}
    assert {i: (r["old_cost"], r["new_cost"], r["cost_ratio"]) for i, r in got.items()} == {5: (30.0, 0.0, 0.0), 6: (0.0, 12.5, None), 9: (13.0, 14.0, 14 / 13)}
    assert got[5]["old_steps"] == ["Sort", "  ->  Seq Scan on t"] and got[5]["new_steps"] == ["Sort", "  ->  Index Scan on t"]

    drills_ = plan_table(spark, {1: plan((500, 1500)), 2: plan((1500, 1600)), 3: plan((0, 1)), 4: plan((2000, 2100)), 5: plan(None)})
    costs = {r["plan_id"]: tuple(r)[2:] for r in plan_captures.drill_plan_costs(drills_, captures).collect()}
    assert costs == {1: (10.0, 30.0, 0.0, True, False), 2: (30.0, 12.5, 13.0, False, False), 3: (None, 10.0, 30.0, None, None)}


def test_maximum_in_windows_of_any_length(spark):
    """Made-up samples some microseconds apart, around 1970 too, against a plain look at every sample."""
    rnd = random.Random(3)
    moment = lambda: rnd.randrange(-40, 90)
    samples = [(rnd.choice("ab"), moment(), rnd.random()) for _ in range(60)]
    windows = [(moment(), moment()) for _ in range(80)] + [(0, 64), (0, 64), (-32, 32), (5, 6), (5, 5)]
    times = lambda *names: [F.timestamp_micros(name).alias(name) for name in names]
    found = max_in_windows(
        spark.createDataFrame(samples, "q string, sampled_at long, x double").select("q", *times("sampled_at"), "x"),
        spark.createDataFrame(windows, "window_start long, window_end long").select(*times("window_start", "window_end")), "x", ["q"],
    )
    got = found.select(F.unix_micros("window_start"), F.unix_micros("window_end"), "q", "x").collect()
    inside = {(a, b, q): [x for p, t, x in samples if p == q and a <= t < b] for a, b in windows for q in "ab"}
    assert sorted(map(tuple, got)) == sorted((*key, max(xs)) for key, xs in inside.items() if xs)


def test_filters_on_window_times_do_not_read_documents_again(spark):
    drills_ = plan_windows(plan_table(spark, {1: plan((0, 9)), 2: plan(None)})).where("window_end > window_start")
    steps = drills_._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in steps if "Filter" in step and "RLIKE" in step]
    assert [r["plan_id"] for r in drills_.collect()] == [1]


def test_summaries_of_empty_tables(spark):
    t = lambda name: spark.createDataFrame([], SCHEMAS[name])
    assert summaries.health_timeline(*map(t, ("probe_latency", "session_samples", "lock_samples", "table_stats_samples", "replica_lag"))).count() == 0
    assert contention.table_lock_contention(*map(t, ("lock_samples", "session_samples", "relation_catalog", "namespace_catalog"))).count() == 0
    report = summaries.drill_reports(plan_table(spark, {1: plan((0, 9)), 2: plan(None)}), *map(t, ("probe_latency", "lock_samples", "replica_lag", "table_stats_samples")))
    assert [(r["plan_id"], r["probes"], r["worst_query"], r["max_waiting"]) for r in report.collect()] == [(1, 0, None, None)]


def test_a_session_that_only_waits_for_itself_blocks_nobody(spark):
    """Made-up locks: pid 1 both holds and waits for relation 7; on relation 8 it is joined by pid 2."""
    rows = [(at(0), pid, "relation", relation, "ExclusiveLock", granted) for pid, relation, granted in
            [(1, 7, True), (1, 7, False), (1, 8, True), (1, 8, False), (2, 8, False), (3, 9, True), (4, None, False), (5, None, True)]]
    found = contention.blocking_sessions(spark.createDataFrame(rows, SCHEMAS["lock_samples"]))
    assert [(r["relation"], r["pid"]) for r in found.collect()] == [(8, 1)]
