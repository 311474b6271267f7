"""Drill outcome jobs: recovery points, grades, incident labels and success rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import drills, latency, plan_captures, prechecks, recoveries, summaries
from opslens.sources import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def recovery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drill run: when it degraded, when it first recovered, and the verdict from the next probe."""
    probes = _t(spark, data_dir, "probe_latency")
    return drills.recovery_points(
        probes, _t(spark, data_dir, "table_stats_samples"), _t(spark, data_dir, "session_samples"),
        _t(spark, data_dir, "lock_samples"), latency.latency_baseline(probes),
    )


def incident_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each degraded period (an incident span of one query) with its likely fault."""
    return drills.incident_labels(
        _t(spark, data_dir, "probe_latency"), _t(spark, data_dir, "lock_samples"),
        _t(spark, data_dir, "table_stats_samples"), _t(spark, data_dir, "order_lines"),
    )


def run_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each run by minutes to recovery with the rubric of its likely drill type."""
    return drills.run_grades(recovery_points(spark, data_dir), incident_labels(spark, data_dir))


def evaluate_success_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each success and back-to-normal condition of each plan, measured and judged."""
    return drills.evaluate_success_rules(
        _t(spark, data_dir, "fault_plans"), _t(spark, data_dir, "table_stats_samples"),
        _t(spark, data_dir, "probe_latency"),
    )


def drill_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the cluster's state at each plan's start would have let the drill begin."""
    return prechecks.drill_precheck(
        _t(spark, data_dir, "fault_plans"), _t(spark, data_dir, "session_samples"), _t(spark, data_dir, "replica_lag")
    )


def drill_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every bloat and lock drill recovered by the rule of its type, how well, and its grade."""
    probes = _t(spark, data_dir, "probe_latency")
    return recoveries.drill_recoveries(
        _t(spark, data_dir, "fault_plans"), _t(spark, data_dir, "session_samples"), _t(spark, data_dir, "table_stats_samples"),
        probes, latency.latency_baseline(probes),
    )


def drill_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened in every drill's window: worst slowdown, waiting sessions, lag and dead rows."""
    return summaries.drill_reports(
        *[_t(spark, data_dir, name) for name in ("fault_plans", "probe_latency", "lock_samples", "replica_lag", "table_stats_samples")]
    )


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every moment at which a query switched to another execution plan."""
    return plan_captures.plan_changes(_t(spark, data_dir, "explain_captures"))


def drill_plan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether execution plans became over half as costly in each drill, and returned to normal afterwards."""
    return plan_captures.drill_plan_costs(_t(spark, data_dir, "fault_plans"), _t(spark, data_dir, "explain_captures"))
