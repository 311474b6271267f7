"""The OLAP probe pack: point, range, aggregate, top-N and join queries over orders.

These are the queries a drill times against the orders tables before, during and
after a fault.  Each takes DataFrames and parameters and returns a DataFrame.

Scale notes: aggregates rely on Spark's partial (map-side) aggregation, so a hot
customer or tenant costs one partial row per map task, not a hot reduce task.
Self-joins on customer are pre-aggregated per side, so a hot customer never
expands into the product of its rows.  Only frames bounded by a parameter (a
top-k list, a sample of k keys) are broadcast explicitly; other joins are left to
the planner's size-checked broadcast and to AQE.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Default clock for look-back queries: the end of the drill fortnight.
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=UTC)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def total_rows(orders: DataFrame) -> DataFrame:
    """One row: rows = all rows of the table."""
    return orders.agg(F.count(F.lit(1)).alias("rows"))


def region_summary(orders: DataFrame, status: str = "pending") -> DataFrame:
    """Orders and mean amount per region among orders of one exact status."""
    return (
        orders.filter(F.col("status") == status)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("amount").cast("double").alias("avg_amount"))
    )


def status_region_avg(orders: DataFrame, status: str = "pending", region: str = "east") -> DataFrame:
    """One row: count and mean amount of orders with one status in one region."""
    return orders.filter((F.col("status") == status) & (F.col("region") == region)).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("amount").cast("double").alias("avg_amount")
    )


def top_customers(orders: DataFrame, n: int = 100, statuses: Sequence[str] | None = None) -> DataFrame:
    """Top n customers by summed amount (NULL totals last), ranked 1..n."""
    rows = orders if statuses is None else orders.filter(F.col("status").isin(list(statuses)))
    totals = rows.groupBy("customer_id").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("orders")
    )
    order = [F.col("total").desc_nulls_last(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(n)
    # The window runs over at most n rows left by the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "total", "orders")


def status_region_matrix(orders: DataFrame) -> DataFrame:
    """Count and mean amount for every raw (status, region) pair."""
    return orders.groupBy("status", "region").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("amount").cast("double").alias("avg_amount")
    )


def region_totals(orders: DataFrame) -> DataFrame:
    """Order count and summed amount per raw region value."""
    return orders.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")
    )


def tenant_status_recent(
    orders: DataFrame,
    tenant: int = 7,
    status: str = "pending",
    minutes: int = 1440,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One row: count and sum of a tenant's orders in one status created in the look-back."""
    since = _ts(as_of) - F.make_dt_interval(mins=F.lit(minutes))
    picked = orders.filter(
        (F.col("tenant_id") == tenant) & (F.col("status") == status) & (F.col("created_at") >= since)
    )
    return picked.agg(
        F.lit(tenant).cast("int").alias("tenant_id"),
        F.lit(status).alias("status"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("total_amount"),
    )


def active_tenant_rows(
    orders: DataFrame, tenant: int = 7, statuses: Sequence[str] = ("pending", "paid")
) -> DataFrame:
    """One row: how many of a tenant's orders have a status in the active set."""
    picked = orders.filter((F.col("tenant_id") == tenant) & F.col("status").isin(list(statuses)))
    return picked.agg(F.lit(tenant).cast("int").alias("tenant_id"), F.count(F.lit(1)).alias("active_rows"))


def load_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row describing a load: orders, id range, lines and orphan lines.

    Two one-row aggregates are stacked and folded, so no cartesian product is planned.
    """
    order_part = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
    ).withColumns({"lines": F.lit(0).cast("bigint"), "orphan_lines": F.lit(0).cast("bigint")})
    known = orders.select(F.col("order_id").alias("known_id")).distinct()
    line_part = (
        lines.select("order_id")
        .join(known, F.col("order_id") == F.col("known_id"), "left")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("known_id").isNull()).alias("orphan_lines"),
        )
        .withColumns(
            {
                "orders": F.lit(0).cast("bigint"),
                "min_order_id": F.lit(None).cast("bigint"),
                "max_order_id": F.lit(None).cast("bigint"),
            }
        )
    )
    both = order_part.unionByName(line_part)
    return both.agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.min("min_order_id").alias("min_order_id"),
        F.max("max_order_id").alias("max_order_id"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("orphan_lines").cast("bigint").alias("orphan_lines"),
    )


def point_lookup(orders: DataFrame, order_id: int) -> DataFrame:
    """The order with this id (pushed into the parquet scan as a filter)."""
    return orders.filter(F.col("order_id") == F.lit(order_id).cast("bigint"))


_ROW_COLS = ["order_id", "customer_id", "status", "amount", "created_at"]


def range_lookup(orders: DataFrame, min_amount: float = 5000, region: str = "east", n: int = 100) -> DataFrame:
    """First n orders by id with amount above a threshold in one region."""
    picked = orders.filter((F.col("amount") > F.lit(min_amount)) & (F.col("region") == region))
    return picked.select(*_ROW_COLS).orderBy("order_id").limit(n)


def latest_orders(orders: DataFrame, n: int = 100) -> DataFrame:
    """The n most recently created orders (ties by order id)."""
    return orders.select(*_ROW_COLS).orderBy(F.col("created_at").desc(), F.col("order_id")).limit(n)


def customer_latest_orders(
    orders: DataFrame, customer_id: int = 10, status: str = "pending", n: int = 20
) -> DataFrame:
    """Latest n orders of one customer in one status."""
    picked = orders.filter((F.col("customer_id") == customer_id) & (F.col("status") == status))
    return (
        picked.select("order_id", "status", "amount", "created_at")
        .orderBy(F.col("created_at").desc(), F.col("order_id"))
        .limit(n)
    )


def sample_draw(order_id: Column, salt: str) -> Column:
    """Repeatable pseudo-random draw of a row: md5 hex of id text + salt."""
    return F.md5(F.concat(order_id.cast("string"), F.lit(salt)))


def sample_orders(orders: DataFrame, n: int = 1000, salt: str = "s") -> DataFrame:
    """n orders with the smallest draws: same rows on any layout, larger n extends it."""
    drawn = orders.select("order_id", sample_draw(F.col("order_id"), salt).alias("draw"))
    return drawn.orderBy("draw", "order_id").limit(n)


def slice_tenant_rows(orders: DataFrame, tenant: int = 7, offset: int = 0, n: int = 5000) -> DataFrame:
    """Rows offset+1 .. offset+n of one tenant ranked by order id.

    Only the first offset+n rows by id can qualify, so a distributed top-k keeps
    them and the numbering runs over that parameter-bounded set.
    """
    head = (
        orders.filter(F.col("tenant_id") == tenant)
        .select("order_id", "status", "amount")
        .orderBy("order_id")
        .limit(offset + n)
    )
    ranked = head.withColumn("rn", F.row_number().over(Window.orderBy("order_id")).cast("bigint"))
    return ranked.filter(F.col("rn") > offset).select("rn", "order_id", "status", "amount")


def _side(orders: DataFrame, status: str, prefix: str) -> DataFrame:
    return orders.filter(F.col("status") == status).select(
        F.col("order_id").alias(f"{prefix}_order_id"),
        "customer_id",
        F.col("amount").alias(f"{prefix}_amount"),
        F.col("region").alias(f"{prefix}_region"),
    )


def paired_rows(
    orders: DataFrame, left_status: str = "pending", right_status: str = "paid", n: int = 100
) -> DataFrame:
    """First n same-customer pairs (left status, right status) by (left id, right id).

    The pair list is never expanded for a whole customer: the first n left rows that
    have any partner bound the answer, and each needs at most its customer's first
    n right rows (a per-group top-n that Spark limits before the shuffle).
    """
    left = _side(orders, left_status, "left")
    right = _side(orders, right_status, "right")
    partners = right.select("customer_id").distinct()
    first_left = left.join(partners, "customer_id", "left_semi").orderBy("left_order_id").limit(n)
    wanted = F.broadcast(first_left.select("customer_id").distinct())  # at most n keys
    w = Window.partitionBy("customer_id").orderBy("right_order_id")
    first_right = (
        right.join(wanted, "customer_id", "left_semi")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .drop("_rn")
    )
    pairs = first_left.join(first_right, "customer_id")
    return (
        pairs.select("left_order_id", "right_order_id", "customer_id", "left_amount", "right_amount")
        .orderBy("left_order_id", "right_order_id")
        .limit(n)
    )


def customer_pair_counts(
    orders: DataFrame, left_status: str = "pending", right_status: str = "paid"
) -> DataFrame:
    """Per customer: left orders, right orders and their product, the pair count."""
    picked = orders.filter(F.col("status").isin(left_status, right_status))
    counts = picked.groupBy("customer_id").agg(
        F.count_if(F.col("status") == left_status).alias("left_orders"),
        F.count_if(F.col("status") == right_status).alias("right_orders"),
    )
    return counts.filter((F.col("left_orders") > 0) & (F.col("right_orders") > 0)).withColumn(
        "pairs", F.col("left_orders") * F.col("right_orders")
    )


def paired_count_by_region(
    orders: DataFrame, left_status: str = "pending", right_status: str = "paid"
) -> DataFrame:
    """Same-customer pair counts grouped by the left order's region.

    Each side is pre-aggregated, (customer, region) -> n and customer -> m, then
    joined and summed as n * m: the same answer as the row join, without the blow-up
    a hot customer would cause.
    """
    left = (
        orders.filter(F.col("status") == left_status)
        .groupBy("customer_id", "region")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    right = (
        orders.filter(F.col("status") == right_status)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    return left.join(right, "customer_id").groupBy("region").agg(F.sum(F.col("n") * F.col("m")).alias("pairs"))


def rows_of_sampled_customers(orders: DataFrame, status: str = "pending", k: int = 10) -> DataFrame:
    """All orders of the customers behind the first k orders (by id) of one status."""
    first = orders.filter(F.col("status") == status).select("order_id", "customer_id").orderBy("order_id").limit(k)
    customers = F.broadcast(first.select("customer_id").distinct())  # at most k keys
    return orders.join(customers, "customer_id", "left_semi").select(*_ROW_COLS)


def gross_by_order(
    orders: DataFrame,
    lines: DataFrame,
    tenant: int = 7,
    status: str = "pending",
    since: dt.datetime = dt.datetime(2026, 3, 9, tzinfo=UTC),
    n: int = 20,
) -> DataFrame:
    """Top n orders of a tenant and status since a time by summed qty * price of their lines."""
    picked = orders.filter(
        (F.col("tenant_id") == tenant) & (F.col("status") == status) & (F.col("created_at") >= _ts(since))
    ).select("order_id")
    joined = picked.join(lines.select("order_id", "qty", "price"), "order_id")
    per_order = joined.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty") * F.col("price")).alias("gross")
    )
    return (
        per_order.select("order_id", "lines", F.col("gross").cast("decimal(38,2)").alias("gross"))
        .orderBy(F.col("gross").desc_nulls_last(), F.col("order_id"))
        .limit(n)
    )


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order id matches no order (an anti-join)."""
    return lines.select("item_id", "order_id", "sku_id").join(
        orders.select("order_id"), "order_id", "left_anti"
    ).select("item_id", "order_id", "sku_id")


def relation_sizes(relations: DataFrame, namespaces: DataFrame, schema: str | None = None) -> DataFrame:
    """Relations with their schema name and sizes, largest first."""
    ns = namespaces.select(F.col("oid").alias("relnamespace"), "nspname")
    if schema is not None:
        ns = ns.filter(F.col("nspname") == schema)
    joined = relations.join(ns, "relnamespace")
    return joined.select(
        "nspname",
        "relname",
        "relkind",
        "table_bytes",
        "index_bytes",
        "total_bytes",
        (F.col("total_bytes") / F.lit(1048576.0)).alias("total_mb"),
    ).orderBy(F.col("total_bytes").desc(), "relname")
