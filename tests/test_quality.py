"""Input-quality splits against SQL and the law clean + quarantined = all rows."""

from __future__ import annotations

import pytest

from opslens.jobs import quality as jobs
from opslens.operators import quality, quality_sql
from opslens.session import run_dir
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["validate_orders", "validate_order_lines"])
def test_quality_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_as_sql(getattr(jobs, name)(spark, data_dir), data_dir, getattr(quality_sql, f"{name.upper()}_SQL"))


def test_split_keeps_every_line(spark, data_root):
    data_dir = f"{data_root}/odd"
    lines = spark.read.parquet(f"{data_dir}/order_lines.parquet")
    orders = spark.read.parquet(f"{data_dir}/tenant_orders.parquet")
    base = run_dir(spark, "split-test")
    quality.write_split(quality.check_order_lines(lines, orders), f"{base}/c", f"{base}/q")
    clean = spark.read.parquet(f"{base}/c").count()
    held = spark.read.parquet(f"{base}/q").count()
    assert clean + held == lines.count()
    assert held == quality.validate_order_lines(lines, orders).select("item_id").distinct().count()
