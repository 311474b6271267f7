"""Probe latency analytics: baselines, slowdown ratios, tags, alert levels, quantiles.

Probes may be delivered twice (exact copies under one probe_id); every report
counts a probe once.  Baselines are tiny (one row per query name or per run and
query) and join back on the query name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions import alert_level, day_utc, floor_ratio, latency_tag
from opslens.operators.asof import asof_attach
from opslens.operators.monitoring import waiting_count
from opslens.operators.skew import replicate_small
from opslens.session import materialize

UTC = dt.timezone.utc
# End of the calm period before the first drill.
DEFAULT_UNTIL = dt.datetime(2026, 3, 4, tzinfo=UTC)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for integer columns (b > 0)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def distinct_probes(probes: DataFrame) -> DataFrame:
    """Each probe once: repeats of a probe_id are exact copies."""
    return probes.dropDuplicates(["probe_id"])


def _baseline_of(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    timed = rows.filter(F.col("latency_ms").isNotNull())
    per = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), F.sum("latency_ms").alias("_sum"))
    return per.select(*keys, "samples", floor_div(F.col("_sum"), F.col("samples")).alias("baseline_ms"))


def small_copy(summary: DataFrame) -> DataFrame:
    """A summary of few groups, worked out once and broadcast if its counted size allows.

    The planner estimates such a summary from the size of its input, so without this it
    would shuffle all probes on a handful of query names once there are many of them.
    """
    return replicate_small(materialize(summary))


def latency_baseline(probes: DataFrame, until: dt.datetime = DEFAULT_UNTIL) -> DataFrame:
    """Per query name: samples and floor of the mean latency before ``until``."""
    calm = distinct_probes(probes.filter(F.col("sampled_at") < _ts(until)))
    return _baseline_of(calm, ["query_name"])


def run_baselines(probes: DataFrame, minutes: int = 60) -> DataFrame:
    """Per run and query: baseline from the first ``minutes`` after the run's first probe."""
    starts = probes.groupBy("run_id").agg(F.min("sampled_at").alias("_start"))
    early = probes.join(small_copy(starts), "run_id").filter(
        (F.col("sampled_at") >= F.col("_start"))
        & (F.col("sampled_at") < F.col("_start") + F.make_dt_interval(mins=F.lit(minutes)))
    )
    return _baseline_of(distinct_probes(early.drop("_start")), ["run_id", "query_name"])


def store_baseline(baselines: DataFrame, path: str) -> None:
    """Write run baselines into a table partitioned by run; a rerun replaces its runs' rows."""
    (
        baselines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_baseline(spark, path: str) -> DataFrame:
    """Read the stored run baselines back in their column order."""
    schema = "run_id string, query_name string, samples bigint, baseline_ms bigint"  # else run 007 would be read as 7
    return spark.read.schema(schema).parquet(path).select("run_id", "query_name", "samples", "baseline_ms")


def tag_probes(probes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Probes with their query's baseline, truncated slowdown ratio and latency tag.

    Shared by the batch job and the streaming job (a stream-static join).
    """
    joined = probes.join(small_copy(baseline.select("query_name", "baseline_ms")), "query_name", "left")
    return joined.select(
        "probe_id",
        "run_id",
        "sampled_at",
        "query_name",
        "latency_ms",
        "baseline_ms",
        floor_ratio(F.col("latency_ms"), F.col("baseline_ms")).alias("ratio"),
        latency_tag(F.col("latency_ms")).alias("tag"),
    )


def latency_slowdown(probes: DataFrame, until: dt.datetime = DEFAULT_UNTIL) -> DataFrame:
    """Each distinct probe against its query's baseline."""
    return tag_probes(distinct_probes(probes), latency_baseline(probes, until))


def alert_levels(probes: DataFrame, locks: DataFrame, preset: str = "bloat") -> DataFrame:
    """Alert level of each probe; the lock preset also counts waiting sessions as of the probe."""
    rows = distinct_probes(probes).select("probe_id", "sampled_at", "latency_ms")
    if preset == "lock":
        snaps = waiting_count(locks).select(F.col("sampled_at").alias("snap_at"), "waiting_sessions")
        rows = asof_attach(rows, [(snaps, "snap_at", "waiting_sessions")], "sampled_at")
        waiting = F.coalesce(F.col("waiting_sessions"), F.lit(0))
    else:
        waiting = None
    return rows.select("probe_id", "sampled_at", "latency_ms", alert_level(F.col("latency_ms"), preset, waiting).alias("level"))


def latency_quantiles(probes: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Exact interpolated percentiles per query (value -> count maps, merged map-side)."""
    timed = distinct_probes(probes).filter(F.col("latency_ms").isNotNull())
    per = timed.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile("latency_ms", list(quantiles)).alias("_q"),
        F.max("latency_ms").alias("max_ms"),
    )
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return per.select("query_name", "samples", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_ms")


def latency_quantiles_approx(probes: DataFrame, q: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Approximate percentile per query with rank error at most samples / accuracy."""
    timed = distinct_probes(probes).filter(F.col("latency_ms").isNotNull())
    return timed.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("latency_ms", q, accuracy).cast("bigint").alias(f"p{round(q * 100):d}_ms"),
    )


def late_probe_counts(probes: DataFrame, allowed_minutes: float = 10) -> DataFrame:
    """Per UTC day and query: probes, probes arriving later than allowed, and the worst delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("sampled_at")
    rows = distinct_probes(probes)
    return rows.groupBy(day_utc(F.col("sampled_at")).alias("day"), "query_name").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(delay_us > F.lit(int(allowed_minutes * 60_000_000))).alias("late"),
        (F.max(delay_us) / 1_000_000.0).alias("max_delay_s"),
    )


def _merged_spans(spans: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Spans (first, last, probes, max_ms) of equal ``keys``, joined where less than the gap lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) >= gap_us
    begins = spans.withColumn("_begins", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_span", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("probes").alias("probes"), F.max("max_ms").alias("max_ms"),
    ).drop("_span")


def incident_spans(probes: DataFrame, limit_ms: int = 1000, gap_minutes: int = 5) -> DataFrame:
    """Runs of alerting probes per query, consecutive ones less than the gap apart.

    Probes are joined into spans within each hour first, so only those few spans, not all
    probes of a busy query, are put in order by one task.
    """
    gap_us = gap_minutes * 60_000_000
    alerting = distinct_probes(probes.filter(F.col("latency_ms") >= limit_ms)).filter(F.col("sampled_at").isNotNull())
    single = alerting.select(
        "query_name", F.floor(F.unix_micros("sampled_at") / 3_600_000_000).alias("_hour"),
        F.col("sampled_at").alias("first"), F.col("sampled_at").alias("last"),
        F.lit(1).cast("bigint").alias("probes"), F.col("latency_ms").alias("max_ms"),
    )
    spans = _merged_spans(_merged_spans(single, ["query_name", "_hour"], gap_us).drop("_hour"), ["query_name"], gap_us)
    span_end = F.timestamp_micros(F.unix_micros("last") + gap_us)
    return spans.select("query_name", F.col("first").alias("span_start"), span_end.alias("span_end"), "probes", "max_ms")


def spans_of(alerting: DataFrame, gap_minutes: int) -> DataFrame:
    """Session windows of alerting probes per query, as a stream keeps them."""
    # A session window still takes a row exactly one gap later, so the gap is a microsecond shorter.
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    spans = alerting.groupBy("query_name", F.session_window("sampled_at", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("probes"), F.max("latency_ms").alias("max_ms")
    )
    return spans.select(
        "query_name", F.col("s.start").alias("span_start"), (F.col("s.end") + F.expr("interval 1 microsecond")).alias("span_end"), "probes", "max_ms"
    )
