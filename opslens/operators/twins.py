"""Twin tables: the same orders stored evenly and lopsidedly, and one query timed on both."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_STATUS = "pending"
OTHER_STATUSES = ("paid", "shipped", "done", "cancelled")


def skewed_status(skew_pct: int) -> Column:
    """A status drawn from the order's id: ``pending`` for ``skew_pct`` of 100 orders, any other for the rest."""
    draw = F.conv(F.substring(F.md5(F.col("order_id").cast("string")), 1, 8), 16, 10).cast("bigint")
    other = F.element_at(F.array(*map(F.lit, OTHER_STATUSES)), (F.floor(draw / 100) % len(OTHER_STATUSES) + 1).cast("int"))
    return F.when(draw % 100 < skew_pct, HOT_STATUS).otherwise(other)


def write_twins(orders: DataFrame, base: str, skew_pct: int = 90) -> tuple[DataFrame, DataFrame]:
    """Write both twins below ``base`` and return them: distributed by order id, and by status.

    The second has one folder for each status, as a node would hold it.  Every task writes its
    own rows there, so the hot status is spread over as many files as there are tasks.
    """
    twins = orders.withColumn("status", skewed_status(skew_pct))
    twins.repartition("order_id").write.parquet(f"{base}/by-order")
    twins.write.partitionBy("status").parquet(f"{base}/by-status")
    read = orders.sparkSession.read.schema(twins.schema)
    return read.parquet(f"{base}/by-order"), read.parquet(f"{base}/by-status")


def pending_by_region(orders: DataFrame) -> DataFrame:
    """Pending orders and their mean amount per region."""
    return orders.where(F.col("status") == HOT_STATUS).groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"), (F.sum("amount").cast("double") / F.nullif(F.count("amount"), F.lit(0))).alias("avg")
    )


def compare_twins(balanced: DataFrame, skewed: DataFrame, base: str) -> DataFrame:
    """Counts, means and run times of the same query on both twins, side by side for each region.

    Each result is written below ``base``, so that its time covers the whole query.
    """
    results, times = [], {}
    for name, twin in (("balanced", balanced), ("skewed", skewed)):
        start = time.perf_counter()
        found = pending_by_region(twin)
        found.write.parquet(f"{base}/{name}-result")
        times[f"{name}_ms"] = F.lit(round(1000 * (time.perf_counter() - start))).cast("bigint")
        results.append(twin.sparkSession.read.schema(found.schema).parquet(f"{base}/{name}-result").withColumn("twin", F.lit(name)))
    of = lambda twin, value: F.max(F.when(F.col("twin") == twin, F.col(value)))
    return results[0].union(results[1]).groupBy("region").agg(
        F.coalesce(of("balanced", "orders"), F.lit(0)).alias("balanced_orders"), F.coalesce(of("skewed", "orders"), F.lit(0)).alias("skewed_orders"),
        of("balanced", "avg").alias("balanced_avg"), of("skewed", "avg").alias("skewed_avg"),
    ).withColumns(times)
