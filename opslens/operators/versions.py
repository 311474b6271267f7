"""Change rounds and row-version accounting.

Update rounds are folded into one projection per table: Python knows the round
list, so each column's change is one expression (a count for sums, an
``aggregate`` over the ordered list of rounds where order matters).  No driver
loop of one job per round, no shuffle per round.

The change feed becomes a version log with a validity interval per version; live,
dead and reclaimable versions follow from the interval ends and the oldest open
snapshot, and compaction keeps what a snapshot may still read.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DEFAULT_HORIZON = dt.datetime(2026, 3, 9, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=UTC)
DRILL_PREFIX = "drill_"


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


# --- change feed to version log -------------------------------------------------

def distinct_changes(changes: DataFrame) -> DataFrame:
    """Redelivered changes are exact copies under one change_id: keep one of each."""
    return changes.dropDuplicates(["change_id"])


def version_intervals(changes: DataFrame) -> DataFrame:
    """All change columns plus version_no and valid_to per distinct change.

    Versions of an order are ordered by (changed_at, change_id); valid_to is the
    next version's changed_at, NULL for the current one.
    """
    w = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    return distinct_changes(changes).select(
        "*",
        F.row_number().over(w).cast("int").alias("version_no"),
        F.lead("changed_at").over(w).alias("valid_to"),
    )


def order_version_intervals(changes: DataFrame) -> DataFrame:
    """One row per version: its number within the order and its validity interval."""
    return version_intervals(changes).select(
        "change_id", "order_id", "op", "version_no", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def order_version_accounting(changes: DataFrame, horizon: dt.datetime = DEFAULT_HORIZON) -> DataFrame:
    """One row: versions, live, dead, reclaimable (dead and ended before the horizon), dead %."""
    log = version_intervals(changes)
    live = F.col("valid_to").isNull() & (F.col("op") != "delete")
    reclaimable = ~live & F.col("valid_to").isNotNull() & (F.col("valid_to") < _ts(horizon))
    counts = log.agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(live).alias("live"),
        F.count_if(reclaimable).alias("reclaimable"),
    )
    return counts.select(
        "versions",
        "live",
        (F.col("versions") - F.col("live")).alias("dead"),
        "reclaimable",
        F.round(100.0 * (F.col("versions") - F.col("live")) / F.when(F.col("versions") > 0, F.col("versions")), 1).alias("dead_pct"),
    )


def compact_order_versions(changes: DataFrame, horizon: dt.datetime = DEFAULT_HORIZON) -> DataFrame:
    """The version log without versions superseded before the horizon."""
    log = version_intervals(changes)
    keep = F.col("valid_to").isNull() | (F.col("valid_to") >= _ts(horizon))
    return log.filter(keep).drop("version_no")


# --- full-table update rounds ----------------------------------------------------

def _toggle_status(s: Column) -> Column:
    return F.when(s == "pending", F.lit("paid")).otherwise(F.lit("pending"))


def _cycle_status(s: Column) -> Column:
    return F.when(s == "review", F.lit("done")).when(s == "done", F.lit("pending")).otherwise(F.lit("review"))


def toggle_prefix(value: Column, prefix: str = DRILL_PREFIX) -> Column:
    """Strip a literal prefix if present, else add it (NULL stays NULL)."""
    return F.when(value.startswith(prefix), F.substring(value, len(prefix) + 1, 1 << 30)).otherwise(
        F.concat(F.lit(prefix), value)
    )


def apply_update_rounds(orders: DataFrame, rounds: int = 8, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """State of every order after ``rounds`` full-table update rounds, in one pass.

    Round r applies mode (r-1) % 5: 0 status toggle, 1 amount +0.01, 2 region prefix
    toggle, 3 status cycle, 4 amount -0.01.  Amount changes commute and become one
    addition; status and region changes are applied in round order.
    """
    modes = [(r - 1) % 5 for r in range(1, rounds + 1)]
    status_steps = [m for m in modes if m in (0, 3)]
    region_steps = modes.count(2)
    delta = Decimal("0.01") * (modes.count(1) - modes.count(4))

    status = F.col("status")
    if status_steps:
        status = F.aggregate(
            F.array(*[F.lit(m) for m in status_steps]),
            status,
            lambda s, m: F.when(m == 0, _toggle_status(s)).otherwise(_cycle_status(s)),
        )
    region = F.col("region")
    if region_steps:
        region = F.aggregate(F.array_repeat(F.lit(0), region_steps), region, lambda v, _: toggle_prefix(v))
    amount = F.col("amount")
    if delta:
        amount = (amount + F.lit(delta)).cast("decimal(18,2)")
    updated = _ts(as_of) if rounds >= 1 else F.col("updated_at")
    return orders.select(
        "order_id",
        status.alias("status"),
        amount.alias("amount"),
        region.alias("region"),
        updated.alias("updated_at"),
    )


# --- batch churn rounds of one tenant ---------------------------------------------

def churn_offsets(rounds: int, batch: int, seed_rows: int) -> list[int]:
    """Window start of each round i = 1..rounds: ((i-1) * batch) % max(seed_rows - batch, 1)."""
    span = max(seed_rows - batch, 1)
    return [((i - 1) * batch) % span for i in range(1, rounds + 1)]


def _hit_rounds(rn: Column, offsets: list[int], width: int) -> Column:
    """Ordered list of rounds i whose window (off(i), off(i) + width] holds rank rn."""
    rounds = F.array(*[F.lit(i) for i in range(1, len(offsets) + 1)])
    offs = F.array(*[F.lit(o) for o in offsets])
    return F.filter(rounds, lambda i: (rn > F.element_at(offs, i)) & (rn <= F.element_at(offs, i) + width))


def ranked_tenant_orders(orders: DataFrame, tenant: int, offsets: list[int], width: int) -> DataFrame:
    """(order_id, rn) of the tenant's first orders by id, as far as any round's window reaches.

    A distributed top-k keeps them, and the numbering runs over a set bounded by the
    parameters, not by the tenant's size.
    """
    reach = max(offsets, default=0) + width
    head = orders.filter(F.col("tenant_id") == tenant).select("order_id").orderBy("order_id").limit(reach)
    return head.withColumn("rn", F.row_number().over(Window.orderBy("order_id")))


def _filler(id_col: Column, last_round: Column, width: int) -> Column:
    return F.repeat(F.substring(F.md5(F.concat(id_col.cast("string"), last_round.cast("string"))), 1, 1), width)


def churn_tenant_orders(
    orders: DataFrame,
    tenant: int = 7,
    rounds: int = 180,
    batch: int = 5000,
    seed_rows: int = 500000,
    width: int = 200,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Final state of one tenant's orders after the batch churn rounds, folded in one pass."""
    offsets = churn_offsets(rounds, batch, seed_rows)
    ranks = ranked_tenant_orders(orders, tenant, offsets, batch)
    rows = orders.filter(F.col("tenant_id") == tenant).join(ranks, "order_id", "left")
    hits = F.coalesce(_hit_rounds(F.col("rn"), offsets, batch), F.array().cast("array<int>"))
    with_hits = rows.withColumn("_hits", hits)
    n_hits = F.size("_hits")
    status = F.aggregate(
        "_hits", F.col("status"),
        lambda s, _: F.when(s == "P", F.lit("S")).otherwise(F.lit("P")),
    )
    bump = F.aggregate("_hits", F.lit(0), lambda acc, i: acc + F.pmod(i, F.lit(11)))
    amount = (F.col("amount") + bump.cast("decimal(10,0)") * F.lit(Decimal("0.73"))).cast("decimal(18,2)")
    hit = n_hits > 0
    return with_hits.select(
        "order_id",
        F.when(hit, status).otherwise(F.col("status")).alias("status"),
        F.when(hit, amount).otherwise(F.col("amount")).alias("amount"),
        F.when(hit, _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, _filler(F.col("order_id"), F.element_at("_hits", -1), width))
        .otherwise(F.col("filler")).alias("filler"),
        n_hits.cast("int").alias("hits"),
    )


def churn_order_items(
    orders: DataFrame,
    lines: DataFrame,
    tenant: int = 7,
    rounds: int = 180,
    batch: int = 5000,
    seed_rows: int = 500000,
    item_batch: int = 5000,
    item_width: int = 120,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Final state of the order lines of one tenant's churned orders, folded in one pass."""
    offsets = churn_offsets(rounds, batch, seed_rows)
    ranks = ranked_tenant_orders(orders, tenant, offsets, item_batch)
    tenant_orders = orders.filter(F.col("tenant_id") == tenant).select("order_id").join(ranks, "order_id", "left")
    rows = lines.join(tenant_orders, "order_id")
    hits = F.coalesce(_hit_rounds(F.col("rn"), offsets, item_batch), F.array().cast("array<int>"))
    with_hits = rows.withColumn("_hits", hits)
    n_hits = F.size("_hits")
    qty = F.aggregate("_hits", F.col("qty"), lambda q, _: F.when(q >= 9, F.lit(1)).otherwise(q + 1))
    price = (F.col("price") + n_hits.cast("decimal(10,0)") * F.lit(Decimal("0.05"))).cast("decimal(18,2)")
    hit = n_hits > 0
    return with_hits.select(
        "item_id",
        "order_id",
        F.when(hit, qty).otherwise(F.col("qty")).cast("int").alias("qty"),
        F.when(hit, price).otherwise(F.col("price")).alias("price"),
        F.when(hit, _ts(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, _filler(F.col("item_id"), F.element_at("_hits", -1), item_width))
        .otherwise(F.col("filler")).alias("filler"),
        n_hits.cast("int").alias("hits"),
    )
