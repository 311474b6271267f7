"""Probe-pack queries against their SQL statements, plus edge cases on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opslens.jobs import pack as jobs
from opslens.operators import pack, pack_sql
from opslens.sources import SCHEMAS
from tests.conftest import assert_same_as_sql

NAMES = [
    "total_rows", "region_summary", "status_region_avg", "top_customers", "status_region_matrix",
    "region_totals", "tenant_status_recent", "active_tenant_rows", "load_summary", "point_lookup",
    "range_lookup", "latest_orders", "customer_latest_orders", "sample_orders", "slice_tenant_rows",
    "paired_rows", "paired_count_by_region", "customer_pair_counts", "rows_of_sampled_customers",
    "gross_by_order", "orphan_order_lines", "relation_sizes",
]


@pytest.mark.parametrize("name", NAMES)
def test_pack_matches_sql(spark, small_dir, name):
    assert_same_as_sql(getattr(jobs, name)(spark, small_dir), small_dir, getattr(pack_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["region_summary", "paired_count_by_region", "top_customers", "load_summary"])
def test_pack_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, getattr(pack_sql, f"{name.upper()}_SQL"))


T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def _orders(spark, rows):
    full = [
        (oid, tenant, cust, status, region, 1, None if amount is None else Decimal(amount), T0, None, "x")
        for oid, tenant, cust, status, region, amount in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["tenant_orders"])


def test_paired_rows_hot_customer_is_bounded(spark):
    rows = [(i, 1, 10, "pending" if i % 2 else "paid", "east", "1.00") for i in range(1, 401)]
    rows += [(1000, 1, 11, "pending", None, None), (1001, 1, 11, " paid", "west", "2.00")]
    orders = _orders(spark, rows)
    got = pack.paired_rows(orders, n=7).collect()
    left = sorted(r[0] for r in rows if r[3] == "pending" and r[2] == 10)
    right = sorted(r[0] for r in rows if r[3] == "paid" and r[2] == 10)
    want = sorted((a, b) for a in left for b in right)[:7]
    assert [(r.left_order_id, r.right_order_id) for r in got] == want
    counts = {r.region: r.pairs for r in pack.paired_count_by_region(orders).collect()}
    assert counts == {"east": len(left) * len(right)}


def test_top_customers_null_totals_last_and_ties(spark):
    orders = _orders(
        spark,
        [(1, 1, 5, "paid", "east", "3.00"), (2, 1, 4, "paid", "east", "3.00"), (3, 1, 3, "paid", None, None)],
    )
    got = [(r.rank, r.customer_id) for r in pack.top_customers(orders, n=5).collect()]
    assert got == [(1, 4), (2, 5), (3, 3)]


def test_status_region_avg_empty_gives_zero_and_null(spark):
    orders = _orders(spark, [(1, 1, 5, "PENDING", "east", "3.00")])
    row = pack.status_region_avg(orders).collect()[0]
    assert row.orders == 0 and row.avg_amount is None


def test_slice_past_end_is_empty(spark):
    orders = _orders(spark, [(i, 7, 1, "paid", "east", "1.00") for i in range(5)])
    assert pack.slice_tenant_rows(orders, offset=10, n=3).count() == 0
    got = [r.order_id for r in pack.slice_tenant_rows(orders, offset=1, n=2).collect()]
    assert got == [1, 2]


def test_sample_is_prefix_stable(spark):
    orders = _orders(spark, [(i, 1, 1, "paid", "east", "1.00") for i in range(200)]).repartition(7)
    small = [r.order_id for r in pack.sample_orders(orders, n=10).collect()]
    large = [r.order_id for r in pack.sample_orders(orders.coalesce(1), n=20).collect()]
    assert large[:10] == small


def test_point_lookup_pushes_filter(spark, small_dir):
    plan = jobs.point_lookup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_id" in plan
    assert pack.point_lookup(spark.range(0).select(F.col("id").alias("order_id")), 5).count() == 0
