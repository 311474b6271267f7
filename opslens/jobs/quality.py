"""Input-quality jobs: split orders and order lines into clean and quarantined tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators import quality
from opslens.session import run_dir
from opslens.sources import read_table


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined orders to a fresh shared folder; return every order's verdict."""
    checked = quality.check_orders(read_table(spark, data_dir, "tenant_orders"))
    base = run_dir(spark, "validated-orders")
    quality.write_split(checked, f"{base}/clean", f"{base}/quarantine")
    clean = spark.read.parquet(f"{base}/clean").select(
        "order_id", "status", "region", F.array().cast("array<string>").alias("reasons")
    )
    held = spark.read.parquet(f"{base}/quarantine").select("order_id", "status", "region", "reasons")
    return clean.unionByName(held)


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined lines to a fresh shared folder; return (item_id, reason) rows."""
    checked = quality.check_order_lines(
        read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "tenant_orders")
    )
    base = run_dir(spark, "validated-order-lines")
    quality.write_split(checked, f"{base}/clean", f"{base}/quarantine")
    held = spark.read.parquet(f"{base}/quarantine")
    return held.select("item_id", F.explode("reasons").alias("reason"))
