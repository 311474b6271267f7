"""Streaming jobs: final tables equal their SQL statement and their batch twins; restarts
do not double-apply."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from opslens.jobs import streams as jobs
from opslens.operators import drills, latency
from opslens.session import run_dir
from opslens.sources import SCHEMAS, read_table, stream_table
from opslens.streaming import feeds, probes, streams_sql
from tests.conftest import assert_same_as_sql, normalized
from tests.test_live_drills import at

NAMES = [
    "dedup_probes_stream", "probe_metrics_per_interval", "latency_slowdown_stream", "incident_spans_stream",
    "lag_breaches_stream", "order_change_rate_stream", "ingest_order_changes",
]


@pytest.mark.parametrize("name", NAMES)
def test_stream_final_table_matches_sql(spark, small_dir, name):
    assert_same_as_sql(getattr(jobs, name)(spark, small_dir), small_dir, getattr(streams_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["ingest_order_changes", "probe_metrics_per_interval", "incident_spans_stream"])
def test_stream_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, getattr(streams_sql, f"{name.upper()}_SQL"))


def test_restart_from_checkpoint_is_idempotent(spark, small_dir):
    base = run_dir(spark, "restart-test")
    first = probes.dedup_probes(spark, stream_table(spark, small_dir, "probe_latency"), base).count()
    again = probes.dedup_probes(spark, stream_table(spark, small_dir, "probe_latency"), base).count()
    assert first == again
    initial = read_table(spark, small_dir, "tenant_orders")
    merged = base + "-merge"
    one = normalized(feeds.ingest_order_changes(spark, initial, stream_table(spark, small_dir, "order_versions"), merged).collect())
    two = normalized(feeds.ingest_order_changes(spark, initial, stream_table(spark, small_dir, "order_versions"), merged).collect())
    assert one == two


def in_arrival_order(spark, folder: str, name: str, arrival: str, parts: int):
    """The table's rows as ``parts`` files below a new folder, written one by one as the returned function is called."""
    table = read_table(spark, folder, name)
    micros = F.unix_micros(arrival)
    cuts = table.select(micros.cast("double").alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0)
    part = sum(((micros > cut).cast("int") for cut in cuts), F.lit(0))
    target = run_dir(spark, f"arrivals-{name}")
    feed = lambda i: table.where(part == i).coalesce(1).write.mode("append").parquet(target)
    return feed, lambda: spark.readStream.schema(table.schema).parquet(target)


def test_closed_intervals_are_written_once_over_several_batches(spark, small_dir):
    feed, stream = in_arrival_order(spark, small_dir, "probe_latency", "received_at", 4)
    base = run_dir(spark, "closing-test")
    sizes = []
    for i in range(4):
        feed(i)
        result = probes.probe_metrics_per_interval(spark, stream(), base)
        closed = spark.read.parquet(f"{base}/intervals/closed/batch=*")
        sizes.append(closed.count())
        assert closed.select("interval_start", "query_name").distinct().count() == sizes[-1]
    assert 0 < sizes[0] < sizes[1] < sizes[2] < sizes[3] < result.count()
    assert_same_as_sql(result, small_dir, streams_sql.PROBE_METRICS_PER_INTERVAL_SQL)


def test_late_probes_are_kept_aside(spark):
    """Made-up probes in three files, by id and minute; the stream is restarted for each file."""
    folder, base = run_dir(spark, "late-probes"), run_dir(spark, "late-test")
    files = [
        ([(1, 0), (2, 60), (3, 5)], {}),  # nothing is late in the first batch
        ([(4, 49), (5, 50), (6, 90), (4, 49)], {4: 660.0}),  # ten minutes behind is still in time, and repeats count once
        ([(7, 70), (8, None), (9, 95)], {4: 660.0, 7: 1200.0}),
    ]
    for rows, late in files:
        probes_ = [(i, "r", None if m is None else at(m), 1, "q", 5, at(100)) for i, m in rows]
        spark.createDataFrame(probes_, SCHEMAS["probe_latency"]).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(SCHEMAS["probe_latency"]).parquet(folder)
        assert {r["probe_id"]: r["behind_s"] for r in probes.late_probes(spark, stream, base, "10 minutes").collect()} == late


def test_change_rates_and_lag_signals_over_several_batches(spark, small_dir):
    feed, stream = in_arrival_order(spark, small_dir, "order_versions", "received_at", 3)
    lag_feed, lag_stream = in_arrival_order(spark, small_dir, "replica_lag", "sampled_at", 3)
    base = run_dir(spark, "rates-test")
    for i in range(3):
        feed(i)
        lag_feed(i)
        rates = feeds.order_change_rate(spark, stream(), f"{base}/rates")
        breaches = feeds.lag_breaches(spark, lag_stream(), f"{base}/lag")
    assert_same_as_sql(rates, small_dir, streams_sql.ORDER_CHANGE_RATE_STREAM_SQL)
    assert_same_as_sql(breaches, small_dir, streams_sql.LAG_BREACHES_STREAM_SQL)


def test_recovery_is_written_while_the_stream_runs(spark, small_dir):
    feed, stream = in_arrival_order(spark, small_dir, "probe_latency", "received_at", 3)
    tables = [read_table(spark, small_dir, n) for n in ("probe_latency", "table_stats_samples", "session_samples", "lock_samples")]
    base = run_dir(spark, "recovery-test")
    written = []
    for i in range(3):
        feed(i)
        result = probes.recovery_stream(spark, stream(), *tables, base)
        written.append(spark.read.parquet(f"{base}/runs/batch=*").where("next is not null").select("run_id").distinct().count())
    assert 0 < written[1] <= written[2] <= result.count()
    ticks = drills.tick_stats(latency.distinct_probes(tables[0]), latency.latency_baseline(tables[0]))
    assert normalized(result.collect()) == normalized(drills.recovery_from_ticks(ticks, *tables[1:]).collect())
