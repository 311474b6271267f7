"""Seed tables of any size, generated on the executors from ``spark.range``.

Every value is a function of the row number (and a seed), so a table is the same
whatever the partitioning, and a retried task regenerates exactly its own rows.
Nothing is built on the driver.

* ``seed_orders`` / ``seed_order_lines``: the deterministic hot-order tables of the
  long-transaction drill (formulas of the row number only).
* ``seed_uniform`` / ``seed_skewed``: the drill tables with random-looking values;
  draws come from a hash of (seed, draw stream, row number) instead of a random
  generator, which makes them repeatable.
* ``seed_if_empty``: the idempotent load (insert only into an empty target).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Status codes of the hot-order generator: 60 % 'P', 30 % 'S', 10 % 'C' by row number mod 10.
HOT_STATUSES = ("P", "S", "C")
# Value lists of the uniform and skewed generators, drawn with equal chance.
UNIFORM_STATUSES = ["pending", "paid", "shipped", "done", "cancelled"]
UNIFORM_REGIONS = ["east", "west", "north", "south", "central"]
# Number of distinct products and of region ids in the hot tables.
HOT_SKUS = 200_000
HOT_REGION_IDS = 32
# Spread of created_at (5 days) and updated_at (1 day) behind the generation time, in seconds.
CREATED_SPREAD_S = 432_000
UPDATED_SPREAD_S = 86_400

_TWO_53 = float(2**53)


def draw(row: Column, seed: int, stream: int) -> Column:
    """A repeatable uniform draw in [0, 1) for one row and one draw stream."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(stream), row), 11)
    return bits.cast("double") / F.lit(_TWO_53)


def _seconds_before(as_of: dt.datetime, seconds: Column) -> Column:
    return F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)) - seconds * F.lit(1_000_000))


def seed_orders(
    spark: SparkSession, rows: int, tenant_mod: int = 64, width: int = 200, as_of: dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Orders 1..rows with tenant, customer, status, region id, amount and times derived from the id.

    tenant = (i-1) mod tenant_mod + 1, customer = 10 i, status by i mod 10 (0-5 'P',
    6-8 'S', 9 'C'), region id = (i-1) mod 32 + 1, amount = (i mod 100000) * 0.13,
    created and updated i mod 5 days and i mod 1 day before ``as_of``; a filler of
    ``width`` 'x'.  ``region`` (a name) is left NULL: the hot tables only know the id.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    i = F.col("id")
    p, s, c = HOT_STATUSES
    status = F.when(i % 10 < 6, p).when(i % 10 < 9, s).otherwise(c)
    return spark.range(1, rows + 1, numPartitions=partitions).select(
        i.alias("order_id"),
        ((i - 1) % tenant_mod + 1).cast("int").alias("tenant_id"),
        (i * 10).alias("customer_id"),
        status.alias("status"),
        F.lit(None).cast("string").alias("region"),
        ((i - 1) % HOT_REGION_IDS + 1).cast("int").alias("region_id"),
        ((i % 100_000) * F.lit(0.13)).cast("decimal(18,2)").alias("amount"),
        _seconds_before(as_of, i % CREATED_SPREAD_S).alias("created_at"),
        _seconds_before(as_of, i % UPDATED_SPREAD_S).alias("updated_at"),
        F.repeat(F.lit("x"), width).alias("filler"),
    )


def seed_order_lines(
    spark: SparkSession, orders: int, per_order: int = 2, width: int = 100, as_of: dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``orders * per_order`` lines: line i belongs to order (i-1) div per_order + 1.

    sku = (i-1) mod 200000 + 1, qty = i mod 7 + 1, price = (i mod 10000) * 0.07,
    updated i mod 1 day before ``as_of``; a filler of ``width`` 'y'.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    i = F.col("id")
    return spark.range(1, orders * per_order + 1, numPartitions=partitions).select(
        i.alias("item_id"),
        (F.floor((i - 1) / F.lit(per_order)) + 1).cast("bigint").alias("order_id"),
        ((i - 1) % HOT_SKUS + 1).alias("sku_id"),
        (i % 7 + 1).cast("int").alias("qty"),
        ((i % 10_000) * F.lit(0.07)).cast("decimal(18,2)").alias("price"),
        _seconds_before(as_of, i % UPDATED_SPREAD_S).alias("updated_at"),
        F.repeat(F.lit("y"), width).alias("filler"),
    )


def _pick(values: list[str], u: Column) -> Column:
    """values[floor(u * len) + 1] for a draw u in [0, 1)."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def seed_uniform(
    spark: SparkSession, rows: int, seed: int = 1, as_of: dt.datetime | None = None, partitions: int | None = None
) -> DataFrame:
    """Rows with user 0..10000, amount 1..10000 (cents), and status and region drawn evenly."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    i = F.col("id")
    return spark.range(1, rows + 1, numPartitions=partitions).select(
        i.alias("id"),
        F.round(draw(i, seed, 1) * 10_000).cast("int").alias("user_id"),
        F.round(draw(i, seed, 2) * 9_999 + 1, 2).cast("decimal(12,2)").alias("amount"),
        _pick(UNIFORM_STATUSES, draw(i, seed, 3)).alias("status"),
        _pick(UNIFORM_REGIONS, draw(i, seed, 4)).alias("region"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )


def seed_skewed(
    spark: SparkSession, rows: int, skew_pct: float = 90, seed: int = 1, as_of: dt.datetime | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Like ``seed_uniform``, but ``skew_pct`` % of rows get status 'pending'.

    The rest fall through a cascade of independent draws: < 0.25 'paid', < 0.5
    'shipped', < 0.75 'done', else 'cancelled', so the remainder splits about
    25 / 37.5 / 28.1 / 9.4 %, not evenly.
    """
    base = seed_uniform(spark, rows, seed, as_of, partitions)
    i = F.col("id")
    status = (
        F.when(draw(i, seed, 5) * 100 < skew_pct, "pending")
        .when(draw(i, seed, 6) < 0.25, "paid")
        .when(draw(i, seed, 7) < 0.5, "shipped")
        .when(draw(i, seed, 8) < 0.75, "done")
        .otherwise("cancelled")
    )
    return base.withColumn("status", status)


def seed_if_empty(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """``new_rows`` when ``existing`` holds no row, else no rows: a load that is safe to repeat.

    The emptiness test reads at most one row of the target.
    """
    return new_rows.filter(F.lit(existing.isEmpty()))
