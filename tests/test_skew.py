"""Skew reports against SQL, plus laws of the sketch and salted operators."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opslens.jobs import skew as jobs
from opslens.operators import skew, skew_sql
from opslens.sources import SCHEMAS
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize(
    "name", ["bucket_shares", "skew_verdict", "value_shares", "sku_line_totals", "rank_partition_keys", "colocated_order_gross", "salted_sku_join"]
)
def test_skew_matches_sql(spark, small_dir, name):
    assert_same_as_sql(getattr(jobs, name)(spark, small_dir), small_dir, getattr(skew_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["bucket_shares", "skew_verdict", "sku_line_totals", "colocated_order_gross", "salted_sku_join"])
def test_skew_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, getattr(skew_sql, f"{name.upper()}_SQL"))


def _lines(spark, rows):
    full = [(i, o, s, q, None if p is None else Decimal(p), None, "f") for i, o, s, q, p in rows]
    return spark.createDataFrame(full, SCHEMAS["order_lines"])


def test_salted_equals_plain(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    plain = sorted(skew.sku_line_totals(lines).collect())
    salted = sorted(skew.sku_line_totals(lines, salts=16).collect())
    assert plain == salted


def test_approx_distinct_within_two_percent(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    exact = lines.agg(*[F.count_distinct(c).alias(c) for c in ["item_id", "order_id", "sku_id", "qty"]]).first()
    for row in jobs.approx_distinct_keys(spark, small_dir).collect():
        assert abs(row.approx_distinct - exact[row.column]) <= 0.02 * exact[row.column]
        assert row.rows == lines.count()


def test_heavy_hitters_against_exact_counts(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    total = lines.count()
    exact = {r.sku_id: r["count"] for r in lines.groupBy("sku_id").count().collect()}
    got = {r.sku_id: r.approx_rows for r in jobs.heavy_hitter_skus(spark, small_dir).collect()}
    for sku, n in exact.items():
        if n >= 0.05 * total:
            assert sku in got
        if n < 0.04 * total:
            assert sku not in got
    for sku, approx in got.items():
        assert abs(approx - exact[sku]) <= 0.01 * total


def test_skew_verdict_empty_and_null_bucket(spark):
    empty = skew.skew_verdict(_lines(spark, []), "sku_id").first()
    assert empty.buckets == 0 and empty.max_rows is None and empty.balanced is None
    rows = [(1, 1, None, 1, "1.00"), (2, 1, 5, 1, "1.00"), (3, 1, 5, 1, "1.00")]
    v = skew.skew_verdict(_lines(spark, rows), "sku_id").first()
    assert v.buckets == 1 and v.max_rows == 2 and v.max_share_pct == pytest.approx(66.7)
    shares = {r.bucket: r.rows for r in skew.bucket_shares(_lines(spark, rows), "sku_id").collect()}
    assert shares[None] == 1 and sum(shares.values()) == 3


def test_multiset_diff_counts_repeats(spark):
    a = _lines(spark, [(1, 1, 1, 1, "1.00"), (1, 1, 1, 1, "1.00"), (2, 1, 1, None, None)])
    b = _lines(spark, [(1, 1, 1, 1, "1.00"), (2, 1, 1, None, None), (3, 1, 1, 1, "1.00")])
    row = skew.multiset_diff(a, b).first()
    assert (row.missing_rows, row.extra_rows) == (1, 1)


def test_rebuild_proves_same_rows(spark, small_dir):
    row = jobs.rebuild_and_verify(spark, small_dir).first()
    assert row.rows_before == row.rows_after and row.missing_rows == 0 and row.extra_rows == 0
    assert row.balanced


def test_colocated_join_moves_no_rows(spark, small_dir):
    plan = jobs.colocated_order_gross(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
