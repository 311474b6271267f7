"""Input quality: normalise order text fields and quarantine rows that cannot be used.

Each row gets the ordered list of reasons that apply; clean rows have none.  The
split into clean and quarantined outputs is one pass with a single projection per
row; the orphan test is one anti-style left join on the order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order statuses the business knows, after trimming and lower-casing.
KNOWN_STATUSES = ["pending", "paid", "shipped", "done", "cancelled", "processing", "review"]
DRILL_PREFIX = "drill_"


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]))


def normalized_status(status: Column) -> Column:
    return F.lower(F.trim(status))


def normalized_region(region: Column) -> Column:
    r = F.lower(F.trim(region))
    return F.when(r.startswith(DRILL_PREFIX), F.substring(r, len(DRILL_PREFIX) + 1, 1 << 30)).otherwise(r)


def check_orders(orders: DataFrame) -> DataFrame:
    """All order columns with status and region normalised and a ``reasons`` array."""
    status = normalized_status(F.col("status"))
    reasons = _reasons(
        (F.col("status").isNull(), "status_missing"),
        (F.col("status").isNotNull() & ~status.isin(KNOWN_STATUSES), "status_unknown"),
        (F.col("amount").isNull(), "amount_missing"),
        (F.col("amount") < 0, "amount_negative"),
        (F.col("region").isNull(), "region_missing"),
        (F.col("updated_at") < F.col("created_at"), "updated_before_created"),
    )
    return orders.withColumns(
        {"status": status, "region": normalized_region(F.col("region")), "reasons": reasons}
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """order_id, normalised status and region, and the reasons that apply."""
    return check_orders(orders).select("order_id", "status", "region", "reasons")


def check_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """All line columns plus the ``reasons`` array (orphan, missing or bad qty and price)."""
    known = orders.select(F.col("order_id").alias("_known"))
    joined = lines.join(known, F.col("order_id") == F.col("_known"), "left")
    reasons = _reasons(
        (F.col("_known").isNull(), "orphan"),
        (F.col("qty").isNull(), "qty_missing"),
        (F.col("qty") <= 0, "qty_not_positive"),
        (F.col("price").isNull(), "price_missing"),
        (F.col("price") < 0, "price_negative"),
    )
    return joined.withColumn("reasons", reasons).drop("_known")


def validate_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (item_id, reason) that applies; clean lines give no rows."""
    checked = check_order_lines(lines, orders)
    return checked.select("item_id", F.explode("reasons").alias("reason"))


def write_split(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows (no reasons, reasons column dropped) and quarantined rows with reasons."""
    clean = F.size("reasons") == 0
    checked.filter(clean).drop("reasons").write.mode("errorifexists").parquet(clean_path)
    checked.filter(~clean).write.mode("errorifexists").parquet(quarantine_path)
