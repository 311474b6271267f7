"""Snapshot analytics jobs over sessions, locks, table health and replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import contention, summaries
from opslens.operators import deadlocks as deadlock_operators
from opslens.operators import monitoring as mon
from opslens.sources import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def stale_drill_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: sessions whose application name starts with the literal prefix, and holders."""
    return mon.stale_drill_sessions(_t(spark, data_dir, "session_samples"))


def sessions_by_name_or_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the drill's lock holder, and those whose query mentions vacuum."""
    return mon.sessions_by_name_or_text(_t(spark, data_dir, "session_samples"))


def vacuum_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bloated tables with the long transaction that keeps their dead rows from being reclaimed."""
    return mon.vacuum_blockers(_t(spark, data_dir, "table_stats_samples"), _t(spark, data_dir, "session_samples"))


def table_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest health row of each table (optionally of one schema and some names)."""
    return mon.table_health_report(_t(spark, data_dir, "table_stats_samples"))


def bloat_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose latest sample has more than ``min_dead`` dead rows, worst first."""
    return mon.bloat_candidates(_t(spark, data_dir, "table_stats_samples"))


def dead_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dead-row share formulas for every health sample."""
    return mon.dead_ratio_report(_t(spark, data_dir, "table_stats_samples"))


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill sessions of each node's latest snapshot at or before ``as_of``, with ages."""
    return mon.session_report(_t(spark, data_dir, "session_samples"))


def table_stat_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-row change of each table since its previous and its first sample."""
    return mon.table_stat_deltas(_t(spark, data_dir, "table_stats_samples"))


def waiting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, sessions with a not-granted lock: lock count and query wait time."""
    return mon.waiting_sessions(_t(spark, data_dir, "session_samples"), _t(spark, data_dir, "lock_samples"))


def exclusive_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, sessions holding granted locks of an exclusive mode, longest held first."""
    return mon.exclusive_holders(_t(spark, data_dir, "session_samples"), _t(spark, data_dir, "lock_samples"))


def wait_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who blocks whom per snapshot: waiting lock rows paired with held ones on the same object."""
    return mon.wait_chain(_t(spark, data_dir, "lock_samples"))


def root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roots of the blocking trees per snapshot with the sessions they hold up and the chain depth."""
    return mon.root_blockers(_t(spark, data_dir, "lock_samples"))


def waiting_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lock snapshot: distinct waiting sessions and waiting lock rows."""
    return mon.waiting_count(_t(spark, data_dir, "lock_samples"))


def connection_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per node and snapshot as a percentage of the connection limit."""
    return mon.connection_pct(_t(spark, data_dir, "session_samples"))


def max_replica_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst replay lag per minute across standbys, 0 when none was measured."""
    return mon.max_replica_lag(_t(spark, data_dir, "replica_lag"))


def oldest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and snapshot: the oldest open transaction start and its session."""
    return mon.oldest_snapshot(_t(spark, data_dir, "session_samples"))


def long_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows whose open transaction is older than ``minutes`` (any state)."""
    return mon.long_transactions(_t(spark, data_dir, "session_samples"))


def slow_active_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active queries running longer than ``seconds``, longest first, with their first 60 characters."""
    return mon.slow_active_queries(_t(spark, data_dir, "session_samples"))


def deadlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that block one another in a circle, and how many others they hold up."""
    return deadlock_operators.deadlocks(read_table(spark, data_dir, "lock_samples"))


def table_lock_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that sessions wait for, with the worst moment and the application that blocks each one most."""
    return contention.table_lock_contention(
        *[_t(spark, data_dir, name) for name in ("lock_samples", "session_samples", "relation_catalog", "namespace_catalog")]
    )


def health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency, connections, lock waits, oldest transaction, dead rows and replication lag on one timeline."""
    return summaries.health_timeline(
        *[_t(spark, data_dir, name) for name in ("probe_latency", "session_samples", "lock_samples", "table_stats_samples", "replica_lag")]
    )
