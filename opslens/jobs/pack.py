"""Probe-pack jobs over the orders tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.operators import pack
from opslens.sources import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tenant_orders")


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows = all rows of the table."""
    return pack.total_rows(_orders(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and mean amount per region among orders of one exact status."""
    return pack.region_summary(_orders(spark, data_dir))


def status_region_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: count and mean amount of orders with one status in one region."""
    return pack.status_region_avg(_orders(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top n customers by summed amount (NULL totals last), ranked 1..n."""
    return pack.top_customers(_orders(spark, data_dir))


def status_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean amount for every raw (status, region) pair."""
    return pack.status_region_matrix(_orders(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and summed amount per raw region value."""
    return pack.region_totals(_orders(spark, data_dir))


def tenant_status_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: count and sum of a tenant's orders in one status created in the look-back."""
    return pack.tenant_status_recent(_orders(spark, data_dir))


def active_tenant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many of a tenant's orders have a status in the active set."""
    return pack.active_tenant_rows(_orders(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing a load: orders, id range, lines and orphan lines."""
    return pack.load_summary(_orders(spark, data_dir), read_table(spark, data_dir, "order_lines"))


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order with this id (pushed into the parquet scan as a filter)."""
    return pack.point_lookup(_orders(spark, data_dir), 1)


def range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First n orders by id with amount above a threshold in one region."""
    return pack.range_lookup(_orders(spark, data_dir))


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n most recently created orders (ties by order id)."""
    return pack.latest_orders(_orders(spark, data_dir))


def customer_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest n orders of one customer in one status."""
    return pack.customer_latest_orders(_orders(spark, data_dir))


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """n orders with the smallest draws: same rows on any layout, larger n extends it."""
    return pack.sample_orders(_orders(spark, data_dir))


def slice_tenant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows offset+1 ."""
    return pack.slice_tenant_rows(_orders(spark, data_dir))


def paired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First n same-customer pairs (left status, right status) by (left id, right id)."""
    return pack.paired_rows(_orders(spark, data_dir))


def paired_count_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-customer pair counts grouped by the left order's region."""
    return pack.paired_count_by_region(_orders(spark, data_dir))


def customer_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: left orders, right orders and their product, the pair count."""
    return pack.customer_pair_counts(_orders(spark, data_dir))


def rows_of_sampled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the customers behind the first k orders (by id) of one status."""
    return pack.rows_of_sampled_customers(_orders(spark, data_dir))


def gross_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top n orders of a tenant and status since a time by summed qty * price of their lines."""
    return pack.gross_by_order(_orders(spark, data_dir), read_table(spark, data_dir, "order_lines"))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order id matches no order (an anti-join)."""
    return pack.orphan_order_lines(read_table(spark, data_dir, "order_lines"), _orders(spark, data_dir))


def relation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relations with their schema name and sizes, largest first."""
    return pack.relation_sizes(
        read_table(spark, data_dir, "relation_catalog"), read_table(spark, data_dir, "namespace_catalog")
    )
