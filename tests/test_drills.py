"""Drill outcomes: recovery points against a plain replay, grade boundaries, labels, rules."""

from __future__ import annotations

import bisect
import datetime as dt
import json

import pytest

from opslens.jobs import drills as jobs
from opslens.jobs import streams as stream_jobs
from opslens.operators import drills, latency
from opslens.sources import SCHEMAS, read_table

UTC = dt.timezone.utc


def _asof(times, values, t):
    i = bisect.bisect_right(times, t)
    return values[i - 1] if i else None


def test_recovery_points_equal_replay(spark, small_dir):
    probes = read_table(spark, small_dir, "probe_latency")
    stats = read_table(spark, small_dir, "table_stats_samples")
    sessions = read_table(spark, small_dir, "session_samples")
    locks = read_table(spark, small_dir, "lock_samples")
    base = {r.query_name: r.baseline_ms for r in latency.latency_baseline(probes).collect()}
    dead, holders, waiting = (sorted(tuple(r) for r in df.collect()) for df in drills.health_snapshots(stats, sessions, locks))
    series = [([r[0] for r in s], [r[-1] for r in s]) for s in (dead, holders, waiting)]
    rows = sorted({r.probe_id: r for r in probes.collect()}.values(), key=lambda r: (r.sampled_at, r.probe_id))
    want = {}
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    for run, rs in by_run.items():
        deg = next((r for r in rs if r.latency_ms is not None and base.get(r.query_name) is not None
                    and r.latency_ms >= 2 * base[r.query_name]), None)
        if deg is None:
            continue
        rec = None
        for r in rs:
            if (r.sampled_at, r.probe_id) <= (deg.sampled_at, deg.probe_id):
                continue
            d, h, w = (_asof(t, v, r.sampled_at) for t, v in series)
            if d is True and h == 0 and (w or 0) < 3:
                rec = r
                break
        want[run] = (deg.probe_id, rec.probe_id if rec else None)
    got = {}
    for r in jobs.recovery_points(spark, small_dir).collect():
        deg_id = next(p.probe_id for p in by_run[r.run_id] if p.sampled_at == r.degraded_at)
        got[r.run_id] = (deg_id, r.recovered_probe_id)
    assert got == want


def test_stream_recovery_equals_batch_ticks(spark, small_dir):
    probes = read_table(spark, small_dir, "probe_latency")
    ticks = drills.tick_stats(latency.distinct_probes(probes), latency.latency_baseline(probes))
    batch = drills.recovery_from_ticks(
        ticks, read_table(spark, small_dir, "table_stats_samples"), read_table(spark, small_dir, "session_samples"),
        read_table(spark, small_dir, "lock_samples"),
    )
    assert sorted(batch.collect()) == sorted(stream_jobs.recovery_stream(spark, small_dir).collect())


@pytest.mark.parametrize(
    "drill_type,minutes,grade",
    [("bloat", 0, "excellent"), ("bloat", 9, "excellent"), ("bloat", 10, "pass"), ("bloat", 20, "needs_improvement"),
     ("lock", 4, "excellent"), ("lock", 5, "pass"), ("lock", 15, "needs_improvement"), ("skew", 19, "pass")],
)
def test_grade_boundaries_fall_to_lower_grade(spark, drill_type, minutes, grade):
    t = dt.datetime(2026, 3, 3, tzinfo=UTC)
    rec = spark.createDataFrame(
        [("r1", t, t, t + dt.timedelta(minutes=minutes), minutes, "recovered")],
        "run_id string, run_start timestamp, degraded_at timestamp, recovered_at timestamp, "
        "minutes_to_recover bigint, verdict string",
    )
    labels = spark.createDataFrame([(t, 5, drill_type)], "span_start timestamp, probes bigint, label string")
    row = drills.run_grades(rec, labels).first()
    assert (row.drill_type, row.grade) == (drill_type, grade)


def test_labels_weigh_evidence_against_the_calm_time(spark):
    # Made-up samples for the test: four waiters and a dead ratio of 0.6 are normal before the drills.
    def at(day, minute):
        return dt.datetime(2026, 3, day, 10, minute, tzinfo=UTC)

    def waiters(ts, n):
        return [(ts, pid, "relation", 1, "AccessShareLock", False) for pid in range(n)]

    def stat(ts, dead):
        return (ts, "n1", "public", "a", 100 - dead, dead, 0, 0, 0, 0, None, None)

    # Snapshots come before the incidents of the 5th, 6th and 7th, and inside that of the 8th.
    locks = spark.createDataFrame(
        waiters(at(3, 0), 4) + waiters(at(5, 0), 9) + waiters(at(6, 0), 4) + waiters(at(8, 31), 5), SCHEMAS["lock_samples"]
    )
    stats = spark.createDataFrame([stat(at(3, 0), 60), stat(at(6, 0), 90), stat(at(7, 0), 60)], SCHEMAS["table_stats_samples"])
    probes = spark.createDataFrame([(d, "r", at(d, 30), 1, "q", 2000, at(d, 30)) for d in (5, 6, 7, 8)], SCHEMAS["probe_latency"])
    lines = {n: spark.createDataFrame([(i, i, i % n, 1, None, None, "f") for i in range(64)], SCHEMAS["order_lines"]) for n in (1, 64)}
    labels = lambda n: [r.label for r in drills.incident_labels(probes, locks, stats, lines[n]).orderBy("span_start").collect()]
    assert labels(64) == ["lock", "bloat", "unknown", "lock"]
    assert labels(1) == ["lock", "bloat", "skew", "lock"]


def test_success_rules_on_made_up_plan(spark):
    # Made-up plan, table-health and probe rows for the test.
    plan = json.dumps({
        "environment": {"window": "2026-03-05T00:00:00+00:00/2026-03-05T01:00:00+00:00"},
        "verification": {"success_conditions": ["dead rows > 400000", "p95 latency > +50%", "cost within 20%"]},
        "rollback": {"success_conditions": ["Dead Tuple  Count < 2000", "latency p95 within 20%"]},
    })
    plans = spark.createDataFrame([(1, "p", plan)], "plan_id long, path string, doc string")
    t = dt.datetime(2026, 3, 5, tzinfo=UTC)
    calm = dt.datetime(2026, 3, 3, tzinfo=UTC)

    def stat(ts, rel, dead):
        return (ts, "n1", "public", rel, 10, dead, 0, 0, 0, 0, None, None)

    stats = spark.createDataFrame(
        [stat(calm, "a", 100), stat(t, "a", 500000), stat(t + dt.timedelta(minutes=59), "a", 90000), stat(t + dt.timedelta(minutes=60), "a", 80000),
         stat(t + dt.timedelta(minutes=90), "a", 1500), stat(t + dt.timedelta(minutes=90), "b", 10), stat(t + dt.timedelta(minutes=120), "a", 70000)],
        SCHEMAS["table_stats_samples"],
    )
    probes = spark.createDataFrame(
        [(1, "r", calm, 1, "q", 100, calm), (2, "r", t, 1, "q", 400, t), (3, "r", t, 1, "q", 400, t),
         (4, "r", t + dt.timedelta(minutes=70), 1, "q", 110, t)],
        SCHEMAS["probe_latency"],
    )
    got = {r.rule: (r.kind, r.measured, r.passed) for r in drills.evaluate_success_rules(plans, stats, probes).collect()}
    assert got["dead rows > 400000"] == ("success", 500000.0, True)
    assert got["p95 latency > +50%"] == ("success", 400.0, True)
    assert got["cost within 20%"][2] is None
    assert got["Dead Tuple  Count < 2000"] == ("back_to_normal", 1500.0, True)
    assert got["latency p95 within 20%"] == ("back_to_normal", 110.0, True)
    soon = drills.evaluate_success_rules(plans, stats.where("n_dead_tup not in (80000, 1500)"), probes, settle=dt.timedelta(minutes=5))
    assert {r.rule: r.measured for r in soon.collect()}["Dead Tuple  Count < 2000"] == 10.0
