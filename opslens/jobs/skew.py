"""Skew diagnosis and repair jobs over the order lines (sku 424242 is the hot product)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import skew, twins
from opslens.session import run_dir
from opslens.sources import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def bucket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of all rows per non-empty bucket."""
    return skew.bucket_shares(_lines(spark, data_dir))


def skew_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: bucket spread, largest share, skew factor and the balanced verdict."""
    return skew.skew_verdict(_lines(spark, data_dir))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of all rows per distinct value (NULL its own value)."""
    return skew.value_shares(_lines(spark, data_dir))


def rank_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate distribution keys by eligibility, bucket balance and distinct count."""
    return skew.rank_partition_keys(_lines(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates of candidate keys and the exact row count, in one pass."""
    return skew.approx_distinct_keys(_lines(spark, data_dir))


def heavy_hitter_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding at least ``min_share`` of rows, from a frequent-items sketch in one pass."""
    return skew.heavy_hitter_skus(_lines(spark, data_dir))


def sku_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: line count, summed qty and summed qty * price."""
    return skew.sku_line_totals(_lines(spark, data_dir))


def salted_sku_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its order and its product's totals, frequent products spread over all tasks."""
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return skew.lines_with_totals(_lines(spark, data_dir), read_table(spark, data_dir, "tenant_orders"), salts)


def colocated_order_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store orders and order lines by order, then total every order without moving a row again."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = skew.store_bucketed(read_table(spark, data_dir, "tenant_orders"), run_dir(spark, "orders-by-order"), "order_id", n)
    lines = skew.store_bucketed(_lines(spark, data_dir), run_dir(spark, "lines-by-order"), "order_id", n)
    return skew.gross_of_colocated(orders, lines)


def rebuild_and_verify(spark: SparkSession, data_dir: str, key: str = "item_id", n: int = 8) -> DataFrame:
    """Write order_lines distributed by ``key`` into a fresh shared folder, then prove it."""
    before = _lines(spark, data_dir)
    target = run_dir(spark, "rebuilt-order-lines")
    skew.write_distributed(before, target, key)
    after = spark.read.schema(before.schema).parquet(target)
    return skew.verify_rebuild(before, after, key, n)


def seeded_twin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending orders per region, counted and timed on an evenly spread and a skewed copy of the orders."""
    base = run_dir(spark, "twins")
    balanced, skewed = twins.write_twins(read_table(spark, data_dir, "tenant_orders"), base)
    return twins.compare_twins(balanced, skewed, base)
