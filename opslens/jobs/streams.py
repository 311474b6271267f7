"""Streaming jobs: each reads its table as a file stream, runs until the input that has
arrived is processed, and returns the resulting table.  Checkpoints and sinks live in
a fresh folder below the shared folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.session import run_dir
from opslens.sources import read_table, stream_table
from opslens.streaming import aborts, feeds, probes


def dedup_probes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each probe once to a parquet table; a restart resumes from the checkpoint."""
    return probes.dedup_probes(spark, stream_table(spark, data_dir, "probe_latency"), run_dir(spark, "dedup-probes"))


def probe_metrics_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval metrics stream into a batch log; the table is the latest row per interval."""
    return probes.probe_metrics_per_interval(
        spark, stream_table(spark, data_dir, "probe_latency"), run_dir(spark, "probe-intervals")
    )


def latency_slowdown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag arriving probes against baselines computed once from the table (stream-static join)."""
    return probes.latency_slowdown_stream(
        spark, stream_table(spark, data_dir, "probe_latency"), read_table(spark, data_dir, "probe_latency"),
        run_dir(spark, "slowdown"),
    )


def incident_spans_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session windows of alerting probes on the stream; closed spans go to a parquet table."""
    return probes.incident_spans_stream(
        spark, stream_table(spark, data_dir, "probe_latency"), read_table(spark, data_dir, "probe_latency"),
        run_dir(spark, "spans"),
    )


def lag_breaches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort signals per minute: worst lag above the limit and how many nodes were above it."""
    return feeds.lag_breaches(spark, stream_table(spark, data_dir, "replica_lag"), run_dir(spark, "lag-breaches"))


def drill_abort_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First breach of each plan's own lag and connection rules; plans are read anew for every batch."""
    return aborts.drill_aborts(
        spark, lambda: read_table(spark, data_dir, "fault_plans"), stream_table(spark, data_dir, "session_samples"),
        stream_table(spark, data_dir, "replica_lag"), run_dir(spark, "drill-aborts"),
    )


def order_change_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and op: changes and distinct orders, from the stream's batch log."""
    return feeds.order_change_rate(spark, stream_table(spark, data_dir, "order_versions"), run_dir(spark, "change-rate"))


def ingest_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the current-orders table and write a snapshot of it."""
    return feeds.ingest_order_changes(
        spark, read_table(spark, data_dir, "tenant_orders"), stream_table(spark, data_dir, "order_versions"),
        run_dir(spark, "current-orders"),
    )


def recovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery per drill run from the probe stream, one observation per fixed tick."""
    return probes.recovery_stream(
        spark, stream_table(spark, data_dir, "probe_latency"), read_table(spark, data_dir, "probe_latency"),
        read_table(spark, data_dir, "table_stats_samples"), read_table(spark, data_dir, "session_samples"),
        read_table(spark, data_dir, "lock_samples"), run_dir(spark, "recovery"),
    )
