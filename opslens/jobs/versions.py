"""Row-version and change-round jobs over the orders and their change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import partial_updates, versions
from opslens.session import run_dir
from opslens.sources import read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_versions")


def order_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version: its number within the order and its validity interval."""
    return versions.order_version_intervals(_changes(spark, data_dir))


def order_version_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: versions, live, dead, reclaimable (dead and ended before the horizon), dead %."""
    return versions.order_version_accounting(_changes(spark, data_dir))


def compact_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted version log to a fresh shared folder and read it back."""
    compacted = versions.compact_order_versions(_changes(spark, data_dir))
    target = run_dir(spark, "compacted-order-versions")
    compacted.write.mode("errorifexists").parquet(target)
    return spark.read.schema(compacted.schema).parquet(target)


def apply_update_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of every order after ``rounds`` full-table update rounds, in one pass."""
    return versions.apply_update_rounds(read_table(spark, data_dir, "tenant_orders"))


def dead_tuple_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order after five updates of the first and of sampled orders, with the dead versions left."""
    return partial_updates.dead_tuple_rounds(read_table(spark, data_dir, "tenant_orders"))


def churn_tenant_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of one tenant's orders after the batch churn rounds, folded in one pass."""
    return versions.churn_tenant_orders(read_table(spark, data_dir, "tenant_orders"))


def churn_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the order lines of one tenant's churned orders, folded in one pass."""
    return versions.churn_order_items(
        read_table(spark, data_dir, "tenant_orders"), read_table(spark, data_dir, "order_lines")
    )
