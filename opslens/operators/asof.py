"""As-of lookup: for each left row, the latest right row at or before its time.

Spark has no as-of join operator.  Both sides are stacked into one timeline and
cut into time buckets; inside a bucket a running ``last(..., ignorenulls)`` picks
the latest right row, and rows whose bucket has no earlier right row take the
last right row of the previous non-empty bucket, found on the small per-bucket
summary.  Work is spread over buckets (and the optional ``by`` keys), never over
one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join_each(
    left: DataFrame,
    rights: Sequence[tuple[DataFrame, str, str]],
    left_ts: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Several as-of lookups in one pass: each (frame, time column, value column) gives
    its latest value at or before the left row's time.

    The right series are stacked into one timeline with one value column each (NULL
    elsewhere), so one bucketed window serves every lookup.
    """
    value_cols = [v for _, _, v in rights]
    # Each series carries its value wrapped in a one-field struct, NULL on the rows of
    # the other series: the latest row of a series wins even when its value is NULL.
    types = {v: F.struct(F.col(v).alias("v")) for _, _, v in rights}
    struct_types = {v: frame.select(types[v].alias("s")).schema["s"].dataType for frame, _, v in rights}
    parts = []
    for frame, ts, value in rights:
        parts.append(frame.select(
            F.col(ts).alias("_rt"),
            *[(types[v] if v == value else F.lit(None).cast(struct_types[v])).alias(v) for v in value_cols],
        ))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return _asof(left, stacked, left_ts, "_rt", value_cols, [], bucket_seconds, per_column=True)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_ts: str,
    right_ts: str,
    values: Sequence[str],
    by: Sequence[str] = (),
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Left rows with ``values`` of the latest right row whose time is <= theirs (NULL if none).

    ``right`` must hold at most one row per (by, right_ts).
    """
    return _asof(left, right, left_ts, right_ts, list(values), list(by), bucket_seconds, per_column=False)


def _asof(left, right, left_ts, right_ts, values, by, bucket_seconds, per_column):
    by = list(by)
    bucket_us = bucket_seconds * 1_000_000
    packed = F.struct(*[F.col(v) for v in values])
    lcols = left.columns
    l = left.select(
        *by, F.col(left_ts).alias("_t"), F.lit(1).alias("_side"), F.struct(*lcols).alias("_left"),
        F.lit(None).cast(right.select(packed.alias("p")).schema["p"].dataType).alias("_val"),
    )
    r = right.select(
        *by, F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(left.select(F.struct(*lcols).alias("s")).schema["s"].dataType).alias("_left"),
        packed.alias("_val"),
    )
    both = l.unionByName(r).withColumn("_b", F.floor(F.unix_micros("_t") / bucket_us))
    # Right rows sort before left rows of the same instant: "at or before" includes equality.
    w = (
        Window.partitionBy(*by, "_b")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if not per_column:
        within = both.withColumn("_in", F.last("_val", ignorenulls=True).over(w))
        last_per_bucket = right.select(
            *by, F.floor(F.unix_micros(right_ts) / bucket_us).alias("_b"), F.col(right_ts).alias("_t"), packed.alias("_val")
        ).groupBy(*by, "_b").agg(F.max_by("_val", "_t").alias("_last"))
        carry_cols = {"_carry": "_last"}
    else:
        within = both.withColumns({f"_in_{v}": F.last(F.col("_val")[v], ignorenulls=True).over(w) for v in values})
        rb = right.select(*by, F.floor(F.unix_micros(right_ts) / bucket_us).alias("_b"), F.col(right_ts).alias("_t"), *values)
        last_per_bucket = rb.groupBy(*by, "_b").agg(
            *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col("_t"))).alias(f"_last_{v}") for v in values]
        )
        carry_cols = {f"_carry_{v}": f"_last_{v}" for v in values}
    # Last right value per bucket, carried forward to later buckets on the small summary.
    left_buckets = both.filter(F.col("_side") == 1).select(*by, "_b").distinct()
    timeline = left_buckets.join(last_per_bucket, by + ["_b"], "full")
    carry_w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = timeline.withColumns(
        {name: F.last(src, ignorenulls=True).over(carry_w) for name, src in carry_cols.items()}
    ).select(*by, "_b", *carry_cols)
    out = within.filter(F.col("_side") == 1).join(carried, by + ["_b"], "left")
    if not per_column:
        val = F.coalesce(F.col("_in"), F.col("_carry"))
        return out.select("_left.*", *[val[v].alias(v) for v in values])
    return out.select("_left.*", *[F.coalesce(F.col(f"_in_{v}"), F.col(f"_carry_{v}"))["v"].alias(v) for v in values])


def asof_attach(
    left: DataFrame,
    rights: Sequence[tuple[DataFrame, str, str]],
    left_ts: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Several as-of lookups against small state series, without windowing the left side.

    The series (each a (frame, time column, value column), one row per change) are
    turned into intervals of constant state, all inside one time bucket: from each
    change point to the next one in its bucket (or the bucket's end), plus a head
    interval from a bucket's start to its first change, holding the state carried in
    from earlier buckets.  Left rows then find their one interval by an equi-join on
    the bucket and a range test.  Only the small series are windowed; the large left
    side is streamed through a join, so a bucket holding a large share of the left
    rows is split by the join's skew handling instead of being sorted in one task.
    """
    value_cols = [v for _, _, v in rights]
    bucket_us = bucket_seconds * 1_000_000
    times = None
    for frame, ts, _ in rights:
        t = frame.select(F.col(ts).alias("_from"))
        times = t if times is None else times.unionByName(t)
    times = times.filter(F.col("_from").isNotNull()).distinct()
    states = asof_join_each(times, rights, "_from", bucket_seconds).withColumn(
        "_b", F.floor(F.unix_micros("_from") / bucket_us)
    )
    in_bucket = Window.partitionBy("_b").orderBy("_from")
    changes = states.select(
        "_b", "_from", F.lead("_from").over(in_bucket).alias("_to"), *value_cols
    )
    per_bucket = states.groupBy("_b").agg(
        F.min("_from").alias("_first"), F.max_by(F.struct(*value_cols), "_from").alias("_last")
    )
    tagged = left.withColumn("_b", F.floor(F.unix_micros(left_ts) / bucket_us))
    left_buckets = tagged.select("_b").filter(F.col("_b").isNotNull()).distinct()
    timeline = left_buckets.join(per_bucket, "_b", "full")
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    heads = timeline.select(
        "_b", F.lit(None).cast("timestamp").alias("_from"), F.col("_first").alias("_to"),
        F.last("_last", ignorenulls=True).over(before).alias("_carry"),
    ).select("_b", "_from", "_to", *[F.col("_carry")[v].alias(v) for v in value_cols])
    intervals = changes.unionByName(heads).select(
        F.col("_b").alias("_ib"), F.col("_from").alias("_if"), F.col("_to").alias("_it"),
        *[F.col(v).alias(f"_iv_{v}") for v in value_cols],
    )
    t = F.col(left_ts)
    cond = (
        (F.col("_b") == F.col("_ib"))
        & (F.col("_if").isNull() | (F.col("_if") <= t))
        & (F.col("_it").isNull() | (t < F.col("_it")))
    )
    joined = tagged.join(intervals, cond, "left")
    return joined.select(*left.columns, *[F.col(f"_iv_{v}").alias(v) for v in value_cols])
