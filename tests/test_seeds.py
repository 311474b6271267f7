"""Seed generators, the idempotent load and the skew-repair helpers, checked against
plain Python and against the unsalted, unpartitioned forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from opslens.operators.skew import colocate, replicate_small, run_on_twins, salted_join
from opslens.sources.seeds import seed_if_empty, seed_order_lines, seed_orders, seed_skewed, seed_uniform

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_seed_orders_follow_the_row_formulas(spark):
    rows = seed_orders(spark, 1000, tenant_mod=7, width=5, as_of=AS_OF, partitions=3).orderBy("order_id").collect()
    assert len(rows) == 1000
    for r in rows[:50] + rows[-50:]:
        i = r.order_id
        assert r.tenant_id == (i - 1) % 7 + 1
        assert r.customer_id == 10 * i
        assert r.status == ("P" if i % 10 < 6 else "S" if i % 10 < 9 else "C")
        assert r.region_id == (i - 1) % 32 + 1
        assert r.amount == (Decimal(i % 100000) * Decimal("0.13")).quantize(Decimal("0.01"))
        assert r.created_at.astimezone(dt.timezone.utc) == AS_OF - dt.timedelta(seconds=i % 432000)
        assert r.updated_at.astimezone(dt.timezone.utc) == AS_OF - dt.timedelta(seconds=i % 86400)
        assert r.filler == "xxxxx"


def test_seed_order_lines_group_into_orders(spark):
    lines = seed_order_lines(spark, 50, per_order=3, width=2, as_of=AS_OF)
    got = {r.item_id: r for r in lines.collect()}
    assert len(got) == 150
    for i, r in got.items():
        assert r.order_id == (i - 1) // 3 + 1
        assert r.sku_id == (i - 1) % 200000 + 1
        assert r.qty == i % 7 + 1
        assert r.price == (Decimal(i % 10000) * Decimal("0.07")).quantize(Decimal("0.01"))
    per_order = lines.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_order) == (3, 3)


def test_uniform_draws_do_not_depend_on_partitioning(spark):
    a = seed_uniform(spark, 2000, seed=5, as_of=AS_OF, partitions=1)
    b = seed_uniform(spark, 2000, seed=5, as_of=AS_OF, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("user_id"), F.max("user_id"), F.min("amount"), F.max("amount"),
                  F.count_distinct("status"), F.count_distinct("region")).first()
    assert 0 <= stats[0] and stats[1] <= 10000
    assert stats[2] >= 1 and stats[3] <= 10000
    assert stats[4] == 5 and stats[5] == 5


def test_skewed_generator_hits_the_requested_share(spark):
    df = seed_skewed(spark, 20000, skew_pct=90, seed=3, as_of=AS_OF)
    shares = {r.status: r["count"] / 20000 for r in df.groupBy("status").count().collect()}
    assert abs(shares["pending"] - 0.90) < 0.01
    # The remainder falls through independent draws: 25 %, 37.5 %, 28.1 %, 9.4 % of 10 %.
    assert abs(shares["paid"] - 0.025) < 0.006
    assert abs(shares["shipped"] - 0.0375) < 0.006
    assert abs(shares["cancelled"] - 0.0094) < 0.004


def test_seed_if_empty_loads_once(spark):
    new = seed_orders(spark, 10, as_of=AS_OF)
    empty = new.limit(0)
    assert seed_if_empty(new, empty).count() == 10
    assert seed_if_empty(new, new).count() == 0


def test_salted_join_equals_plain_join(spark):
    # Made-up lines: key 1 is hot, key 3 has no partner, key 9 is only on the small side.
    big = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 5) + 2, i % 4) for i in range(1, 400)] + [(1000, None, 1), (1001, 3, 2), (1001, 3, 2)],
        "item_id long, sku_id long, qty long",
    )
    small = spark.createDataFrame([(1, "hot"), (2, "a"), (4, "b"), (5, "c"), (6, "d"), (9, "e")], "sku_id long, name string")
    plain = big.join(small, "sku_id")
    salted = salted_join(big, small, "sku_id", [1], salts=8, salt_of="item_id")
    assert sorted(salted.select(*plain.columns).collect()) == sorted(plain.collect())
    plain_left = big.join(small, "sku_id", "left")
    salted_left = salted_join(big, small, "sku_id", [1], salts=8, how="left")
    assert sorted(salted_left.select(*plain_left.columns).collect(), key=str) == sorted(plain_left.collect(), key=str)


def test_replicate_small_checks_the_size(spark):
    small = spark.range(10)
    big = spark.range(100)
    joined = spark.range(1000).join(replicate_small(small, limit_rows=50), "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert replicate_small(big, limit_rows=50) is big


def test_colocated_join_needs_no_extra_exchange(spark):
    a, b = colocate(spark.range(1000).withColumn("v", F.col("id") % 7), spark.range(0, 1000, 2), "id", 6)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "id")
        plan = joined._jdf.queryExecution().sparkPlan().toString()
        executed = joined._jdf.queryExecution().executedPlan().toString()
        assert executed.count("Exchange hashpartitioning") == 2, plan
        assert joined.count() == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_run_on_twins_labels_each_copy(spark):
    skewed = seed_skewed(spark, 1000, skew_pct=90, seed=2, as_of=AS_OF)
    balanced = seed_uniform(spark, 1000, seed=2, as_of=AS_OF)
    out = run_on_twins(lambda df: df.filter(F.col("status") == "pending").agg(F.count(F.lit(1)).alias("n")), skewed, balanced)
    got = {r.variant: r.n for r in out.collect()}
    assert set(got) == {"skewed", "balanced"}
    assert got["skewed"] > 800 > 400 > got["balanced"]
