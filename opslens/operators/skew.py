"""Skew diagnosis and repair: bucket shares, hot values, key ranking, rebuilds.

A distribution column spreads rows over nodes by a hash of its value.  Buckets
here use the first 8 hex digits of md5 of the value's decimal text, so a report is
the same on any engine and any partitioning.  Every report aggregates first and
only then computes shares over the small aggregated frame; totals enter as scalar
subqueries (one value computed once), never as a cartesian product.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions import md5_bucket, share_pct


def bucket_counts(df: DataFrame, column: str = "sku_id", n: int = 8) -> DataFrame:
    """Rows per md5 bucket of a column (NULL values form the NULL bucket)."""
    return df.groupBy(md5_bucket(F.col(column), n).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def bucket_shares(df: DataFrame, column: str = "sku_id", n: int = 8) -> DataFrame:
    """Rows and share of all rows per non-empty bucket."""
    counts = bucket_counts(df, column, n)
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("bucket", "rows", share_pct(F.col("rows"), total).alias("share_pct"))


def skew_verdict(df: DataFrame, column: str = "sku_id", n: int = 8, limit_pct: float = 50) -> DataFrame:
    """One row: bucket spread, largest share, skew factor and the balanced verdict."""
    counts = bucket_counts(df, column, n)
    real = F.col("bucket").isNotNull()
    summary = counts.agg(
        F.count_if(real).cast("int").alias("buckets"),
        F.max(F.when(real, F.col("rows"))).alias("max_rows"),
        F.min(F.when(real, F.col("rows"))).alias("min_rows"),
        F.sum("rows").alias("_total"),
    )
    max_share = share_pct(F.col("max_rows"), F.col("_total"))
    return summary.select(
        "buckets",
        "max_rows",
        "min_rows",
        max_share.alias("max_share_pct"),
        ((F.col("max_rows") - F.col("min_rows")) / F.col("max_rows").cast("double")).alias("skew_factor"),
        (max_share <= F.lit(limit_pct)).alias("balanced"),
    )


def value_shares(df: DataFrame, column: str = "sku_id") -> DataFrame:
    """Rows and share of all rows per distinct value (NULL its own value)."""
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select("value", "rows", share_pct(F.col("rows"), total).alias("share_pct"))


def skew_factor(counts: DataFrame, rows_col: str = "rows") -> DataFrame:
    """Largest / smallest count and (max - min) / max over a frame of counts."""
    return counts.agg(
        (F.max(rows_col) / F.min(rows_col).cast("double")).alias("max_over_min"),
        ((F.max(rows_col) - F.min(rows_col)) / F.max(rows_col).cast("double")).alias("skew_factor"),
    )


def _stacked(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """One (column, value-as-text) row per input row and candidate: a single scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in candidates])
    return df.select(F.inline(pairs))


def rank_partition_keys(
    df: DataFrame, candidates: Sequence[str] = ("item_id", "order_id", "sku_id", "qty"), n: int = 8
) -> DataFrame:
    """Rank candidate distribution keys by eligibility, bucket balance and distinct count.

    Eligible keys have at least 100 * n distinct values and no value over 10 % of rows.
    The table is scanned once; per-value counts are combined map-side before the shuffle.
    """
    per_value = _stacked(df, candidates).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_value = per_value.withColumn("bucket", md5_bucket(F.col("value"), n))
    per_bucket = (
        per_value.filter(F.col("bucket").isNotNull())
        .groupBy("column", "bucket")
        .agg(F.sum("rows").alias("bucket_rows"))
        .groupBy("column")
        .agg(F.max("bucket_rows").alias("max_bucket_rows"))
    )
    per_column = per_value.groupBy("column").agg(
        F.count("value").alias("distinct_values"),
        F.max("rows").alias("top_rows"),
        F.sum("rows").alias("total_rows"),
    )
    joined = per_column.join(per_bucket, "column", "left")
    stats = joined.select(
        "column",
        "distinct_values",
        share_pct(F.col("top_rows"), F.col("total_rows")).alias("top_share_pct"),
        share_pct(F.col("max_bucket_rows"), F.col("total_rows")).alias("max_bucket_share_pct"),
    ).withColumn(
        "eligible",
        F.coalesce((F.col("distinct_values") >= 100 * n) & (F.col("top_share_pct") <= 10), F.lit(False)),
    )
    # One row per candidate column: the ranking window is over a handful of rows.
    order = Window.orderBy(
        F.col("eligible").desc(),
        F.col("max_bucket_share_pct").asc_nulls_last(),
        F.col("distinct_values").desc(),
        F.col("column"),
    )
    return stats.withColumn("rank", F.row_number().over(order).cast("int"))


def approx_distinct_keys(
    df: DataFrame, candidates: Sequence[str] = ("item_id", "order_id", "sku_id", "qty"), lg_k: int = 16
) -> DataFrame:
    """HyperLogLog distinct estimates of candidate keys and the exact row count, in one pass.

    Each task builds one mergeable HLL sketch per column (2^lg_k slots; lg_k 16 gives
    a relative standard error near 0.4 %), sketches are merged, and the estimate is
    read off the merged sketch.  NULLs are not counted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(f"_d{i}") for i, c in enumerate(candidates)]
    one = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("bigint").alias("approx_distinct"), F.col("rows").alias("rows"))
          for i, c in enumerate(candidates)]
    )
    return one.select(F.inline(rows))


def heavy_hitter_skus(
    lines: DataFrame, min_share: float = 0.05, column: str = "sku_id", tracked: int = 10000
) -> DataFrame:
    """Values holding at least ``min_share`` of rows, from a frequent-items sketch in one pass.

    Each task builds a bounded sketch (``tracked`` counters) and sketches merge; the
    estimate error is far below 1 % of the rows.  Values estimated above the
    threshold minus half a point (or half of a threshold below one point) are reported,
    which keeps every true heavy hitter.
    """
    slack = min(0.005, min_share / 2)
    k = math.ceil(1 / (min_share - slack))
    tracked = max(tracked, 10 * k)
    sketch = lines.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").cast("bigint").alias(column),
        F.col("t.count").cast("bigint").alias("approx_rows"),
        "total",
    )
    return items.filter(
        F.col(column).isNotNull() & (F.col("approx_rows") >= F.lit(min_share - slack) * F.col("total"))
    ).select(column, "approx_rows")


def sku_line_totals(lines: DataFrame, salts: int = 1) -> DataFrame:
    """Per product: line count, summed qty and summed qty * price.

    With ``salts`` > 1 the hot product's rows are first grouped by (sku, salt), the
    salt a hash of the line id (stable on recomputation), and the partial sums are
    then combined per sku.  Spark's map-side partial aggregation already bounds the
    hot key, so the default is a plain grouping; both give the same rows.
    """
    gross_expr = F.col("qty") * F.col("price")
    if salts <= 1:
        grouped = lines.groupBy("sku_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"), F.sum(gross_expr).alias("gross")
        )
    else:
        salt = F.pmod(F.xxhash64("item_id"), F.lit(salts))
        partial = lines.groupBy("sku_id", salt.alias("_salt")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"), F.sum(gross_expr).alias("gross")
        )
        grouped = partial.groupBy("sku_id").agg(
            F.sum("lines").alias("lines"), F.sum("qty").alias("qty"), F.sum("gross").alias("gross")
        )
    return grouped.select(
        "sku_id",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("qty").cast("bigint").alias("qty"),
        F.col("gross").cast("decimal(38,2)").alias("gross"),
    )


def multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of ``a`` missing from ``b`` and rows of ``b`` extra to ``a``, with multiplicity.

    Both sides are tagged and grouped once on all columns (one shuffle, partial
    counts combined map-side) instead of two EXCEPT ALL passes.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def write_distributed(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` hash-distributed by ``key`` (the rebuilt table), in as many tasks as the session shuffles with."""
    df.repartition(F.col(key)).write.mode("errorifexists").parquet(path)


def verify_rebuild(
    before: DataFrame, after: DataFrame, key: str = "item_id", n: int = 8, limit_pct: float = 50
) -> DataFrame:
    """One row proving a rebuild: row counts, multiset difference and bucket balance of the key."""
    counts = before.agg(F.count(F.lit(1)).alias("rows_before")).unionByName(
        after.agg(F.count(F.lit(1)).alias("rows_after")), allowMissingColumns=True
    ).agg(F.max("rows_before").alias("rows_before"), F.max("rows_after").alias("rows_after"))
    diff = multiset_diff(before, after)
    verdict = skew_verdict(after, key, n, limit_pct).select("max_share_pct", "balanced")
    parts = [
        counts.select("rows_before", "rows_after", *[F.lit(None).cast(t).alias(c) for c, t in
                      [("missing_rows", "bigint"), ("extra_rows", "bigint"), ("max_share_pct", "double"), ("balanced", "boolean")]]),
        diff.select(F.lit(None).cast("bigint").alias("rows_before"), F.lit(None).cast("bigint").alias("rows_after"),
                    "missing_rows", "extra_rows", F.lit(None).cast("double").alias("max_share_pct"),
                    F.lit(None).cast("boolean").alias("balanced")),
        verdict.select(F.lit(None).cast("bigint").alias("rows_before"), F.lit(None).cast("bigint").alias("rows_after"),
                       F.lit(None).cast("bigint").alias("missing_rows"), F.lit(None).cast("bigint").alias("extra_rows"),
                       "max_share_pct", "balanced"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(*[F.max(c).alias(c) for c in
                         ["rows_before", "rows_after", "missing_rows", "extra_rows", "max_share_pct", "balanced"]])


def replicate_small(df: DataFrame, limit_rows: int = 10_000) -> DataFrame:
    """``df`` marked for broadcast (a copy on every executor) when it has at most ``limit_rows`` rows.

    The size test reads at most ``limit_rows + 1`` rows; a larger frame is returned
    unchanged and joins with it stay shuffled.
    """
    if df.limit(limit_rows + 1).count() <= limit_rows:
        return F.broadcast(df)
    return df


def colocate(a: DataFrame, b: DataFrame, key: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Both sides hash-partitioned on ``key`` into the same ``n`` partitions.

    A join or grouping on ``key`` over the pair needs no further exchange; reuse the
    pair for every join on that key instead of shuffling per join.
    """
    return a.repartition(n, F.col(key)), b.repartition(n, F.col(key))


def store_bucketed(df: DataFrame, path: str, key: str, n: int) -> DataFrame:
    """Write ``df`` as a table of ``n`` buckets by ``key`` and read it; joins and groupings on the key need no exchange."""
    table = "bucketed_" + uuid.uuid4().hex
    writer = df.repartition(n, F.col(key)).write.bucketBy(n, key).sortBy(key)
    writer.option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def gross_of_colocated(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines and gross value of every order that has lines; both tables are bucketed by ``order_id``.

    The merge hint keeps the planner from broadcasting a side, which would move rows that already lie together.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("gross")
    )
    return orders.select("order_id").hint("merge").join(per_order, "order_id")


def salted_join(
    big: DataFrame, small: DataFrame, key: str, hot_keys: Sequence, salts: int = 16, how: str = "inner",
    salt_of: str | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` with the hot keys spread over ``salts`` tasks.

    A row of ``big`` with a hot key gets a salt from a hash of ``salt_of`` (a column
    that varies within the key, such as a row id) or of the whole row, so a retried
    task salts alike; other rows get salt 0.  ``small`` rows of hot keys are repeated once per salt, the others once.
    The result equals the plain join on ``key``; ``hot_keys`` is a short list, as a
    heavy-hitter report gives.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.col(key).isin(list(hot_keys)) if hot_keys else F.lit(False)
    salt_src = [F.col(salt_of)] if salt_of else [F.col(c) for c in big.columns]
    salted_big = big.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64(*salt_src), F.lit(salts))).otherwise(F.lit(0)))
    spread = F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(spread.cast("array<bigint>")))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def lines_with_totals(lines: DataFrame, orders: DataFrame, salts: int = 16) -> DataFrame:
    """Every line that has an order, with that order and the totals of its product.

    The totals count all lines of a product.  Orders spread the lines evenly, but products do not,
    so the lines of frequent products go to ``salts`` tasks each.
    """
    hot = [row["sku_id"] for row in heavy_hitter_skus(lines).collect()]  # each holds 5 % of all lines, so 22 at most
    ordered = lines.select("item_id", "order_id", "sku_id", "qty", "price").join(
        orders.select("order_id", "tenant_id", "customer_id", "status", "region", "created_at"), "order_id"
    )
    totals = sku_line_totals(lines).withColumnsRenamed({"lines": "product_lines", "qty": "product_qty", "gross": "product_gross"})
    joined = salted_join(ordered, totals, "sku_id", hot, salts, salt_of="item_id")
    return joined.select(
        "item_id", "order_id", "sku_id", "qty", "price", "tenant_id", "customer_id", "status", "region", "created_at",
        "product_lines", "product_qty", "product_gross",
    )


def run_on_twins(query, skewed: DataFrame, balanced: DataFrame, label: str = "variant") -> DataFrame:
    """One query run on two copies of a table, the results stacked with a ``label`` column."""
    return query(skewed).withColumn(label, F.lit("skewed")).unionByName(
        query(balanced).withColumn(label, F.lit("balanced"))
    )
