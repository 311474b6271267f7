"""Update rounds that hit only a part of a table: its first rows, or a random sample.

Which rows belong to the lowest n of an order is one comparison with the n-th key.  That key is
found by counting: rows are counted per range of keys, the range that holds the n-th is counted
again in finer ranges, and only the last one is sorted.  So no task sorts a share of the table.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from opslens.operators.monitoring import DEFAULT_AS_OF

#: Each count tells 2 ** RANGE_BITS ranges apart.
RANGE_BITS = 12
#: Rows that one task may sort.
SORTED_ROWS = 100_000


def nth_key(rows: DataFrame, rank: str, keys: list[str], n: int, sorted_rows: int = SORTED_ROWS) -> Row | None:
    """The n-th smallest row (from 1) by ``keys``; None if n is 0 or there are fewer rows.

    ``rank`` is a bigint column that rises with the keys, though several keys may share one rank.
    """
    bounds = rows.agg(F.min(rank).alias("low"), F.max(rank).alias("high"), F.count(rank).alias("rows")).first()
    if not 0 < n <= bounds["rows"]:
        return None
    shift = (bounds["low"] ^ bounds["high"]).bit_length() if bounds["low"] ^ bounds["high"] >= 0 else 64
    inside, size = rows.where(F.col(rank).isNotNull()), bounds["rows"]
    while size > sorted_rows and shift > 0:
        shift = max(shift - RANGE_BITS, 0)
        part = F.shiftright(rank, shift)
        counts = sorted(inside.groupBy(part.alias("part")).count().collect())
        upto = accumulate(count for _, count in counts)
        chosen, size, before = next((p, c, total - c) for (p, c), total in zip(counts, upto, strict=True) if total >= n)
        inside, n = inside.where(part == chosen), n - before
    return inside.select(*keys).orderBy(*keys).offset(n - 1).first()


def up_to(key: Row | None) -> Column:
    """Whether a row's keys are at or before ``key``."""
    if key is None:
        return F.lit(False)
    names = key.__fields__
    return F.coalesce(F.struct(*names) <= F.struct(*[F.lit(key[c]).alias(c) for c in names]), F.lit(False))


def draw(round_number: int) -> Column:
    """The place of an order in a round's random sample: a hash that anyone can repeat."""
    return F.md5(F.concat(F.col("order_id").cast("string"), F.lit(str(round_number))))


def dead_tuple_rounds(orders: DataFrame, share_pct: int = 40, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every order after five partial updates, and the number of old versions they leave behind.

    The first three rounds (status, amount, region) hit the ``share_pct`` percent of orders with
    the lowest ids; the fourth (status) and fifth (amount) each hit a new random sample of the
    same size.  Every hit leaves one dead version and sets ``updated_at`` to ``as_of``.
    """
    ids = orders.select("order_id", F.col("order_id").alias("rank"))
    n = ids.count() * share_pct // 100
    first = up_to(nth_key(ids, "rank", ["order_id"], n))
    sampled = {}
    for number in (4, 5):
        drawn = orders.select("order_id", draw(number).alias(f"draw_{number}"))
        rank = F.conv(F.substring(f"draw_{number}", 1, 15), 16, 10).cast("bigint")
        sampled[number] = up_to(nth_key(drawn.withColumn("rank", rank), "rank", [f"draw_{number}", "order_id"], n))
    hit = orders.select("order_id", "status", "amount", "region", "updated_at", draw(4).alias("draw_4"), draw(5).alias("draw_5"))
    hit = hit.withColumns({"first": first, "fourth": sampled[4], "fifth": sampled[5]})
    cent = F.lit("0.01").cast("decimal(18,2)")
    change = F.col("first").cast("int") - F.col("fifth").cast("int")
    return hit.select(
        "order_id",
        F.when(F.col("fourth"), "review").when(F.col("first"), "processing").otherwise(F.col("status")).alias("status"),
        (F.col("amount") + change * cent).cast("decimal(18,2)").alias("amount"),
        F.when(F.col("first"), F.concat(F.lit("drill_"), "region")).otherwise(F.col("region")).alias("region"),
        F.when(F.col("first") | F.col("fourth") | F.col("fifth"), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
        (3 * F.col("first").cast("int") + F.col("fourth").cast("int") + F.col("fifth").cast("int")).alias("dead_versions"),
    )
