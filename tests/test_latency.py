"""Latency analytics and log parsing against SQL; as-of lookups and stored baselines by law."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from opslens.operators import latency, rollups
from opslens.operators.asof import asof_join
from opslens.operators.monitoring import waiting_count
from opslens.session import run_dir
from opslens.sources import SCHEMAS, read_table


def test_asof_join_edges(spark):
    def t(m):
        return dt.datetime(2026, 3, 3, 0, m, tzinfo=dt.timezone.utc)

    left = spark.createDataFrame([(1, t(0)), (2, t(5)), (3, t(7)), (4, t(59))], "id long, ts timestamp")
    right = spark.createDataFrame([(t(5), 50), (t(6), 60)], "at timestamp, v int")
    got = {r.id: r.v for r in asof_join(left, right, "ts", "at", ["v"], bucket_seconds=120).collect()}
    assert got == {1: None, 2: 50, 3: 60, 4: 60}


def test_store_baseline_rerun_replaces(spark, small_dir):
    probes = spark.read.parquet(f"{small_dir}/probe_latency.parquet")
    table = run_dir(spark, "baseline-test")
    base = latency.run_baselines(probes)
    latency.store_baseline(base, table)
    latency.store_baseline(base, table)
    stored = latency.read_baseline(spark, table)
    assert stored.count() == base.count()
    assert sorted(stored.collect()) == sorted(base.collect())


def test_spans_end_at_the_gap_and_cross_hours(spark):
    start = dt.datetime(2026, 3, 3, 9, 58, tzinfo=dt.timezone.utc)
    # Minutes after 09:58: the first four cross the hour, the fifth is exactly one gap later.
    minutes = [0, 1, 3, 7, 12, 90]
    rows = [(i, "r", start + dt.timedelta(minutes=m), 1, "q", 1000 + i, start) for i, m in enumerate(minutes)]
    probes = spark.createDataFrame([*rows, rows[0]], SCHEMAS["probe_latency"])
    got = [(r.probes, r.max_ms, (r.span_end - r.span_start).seconds // 60) for r in latency.incident_spans(probes).orderBy("span_start").collect()]
    assert got == [(4, 1003, 12), (1, 1004, 5), (1, 1005, 5)]


def test_run_ids_are_stored_as_text(spark):
    base = spark.createDataFrame([("007", "q", 1, 5)], "run_id string, query_name string, samples bigint, baseline_ms bigint")
    table = run_dir(spark, "baseline-text")
    latency.store_baseline(base, table)
    assert latency.read_baseline(spark, table).first().run_id == "007"


def test_rollups_answer_within_the_rank_error(spark, small_dir):
    table = read_table(spark, small_dir, "probe_latency")
    path = run_dir(spark, "rollups-test")
    for _ in range(2):  # a rerun replaces what it wrote
        rollups.store_rollups(table, path)
    groups = defaultdict(list)
    for p in table.dropDuplicates(["probe_id"]).where("latency_ms is not null").collect():
        groups[p.query_name, p.sampled_at.date()].append(p.latency_ms)
    got = {(r.query_name, r.period_start.date()): r for r in rollups.percentiles(rollups.read_rollups(spark, path)).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        r, n = got[key], len(values)
        assert (r.samples, r.max_ms) == (n, max(values))
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            first, last = sum(v < value for v in values) + 1, sum(v <= value for v in values)
            assert first <= last and first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1
