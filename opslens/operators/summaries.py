"""All signals of the cluster side by side: for every stretch of time, and for every drill."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.functions import floor_ratio
from opslens.operators.drills import attach_to_windows
from opslens.operators.latency import DEFAULT_UNTIL, distinct_probes
from opslens.operators.monitoring import connection_pct, oldest_snapshot, waiting_count
from opslens.plans.documents import as_text, at, parse_plans, with_window_bounds


def _stacked(*frames: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def health_timeline(
    probes: DataFrame, sessions: DataFrame, locks: DataFrame, stats: DataFrame, lag: DataFrame, width: dt.timedelta = dt.timedelta(minutes=10)
) -> DataFrame:
    """One row per interval in which anything was sampled, with the worst value of every signal.

    Each table is reduced to its intervals before they are put together.  A signal without a value
    is NULL, so 0 always means that zero was measured.
    """
    micros = width // dt.timedelta(microseconds=1)
    begin = F.timestamp_micros(F.unix_micros("sampled_at") - F.pmod(F.unix_micros("sampled_at"), F.lit(micros))).alias("interval_start")
    worst = lambda rows, value, name: rows.groupBy(begin).agg(F.max(value).alias(name))
    latency = distinct_probes(probes).groupBy(begin).agg(F.count(F.lit(1)).alias("probes"), F.percentile("latency_ms", 0.95).alias("p95_ms"))
    signals = {
        "p95_ms": latency, "connection_pct": worst(connection_pct(sessions), "pct", "connection_pct"),
        "waiting_sessions": worst(waiting_count(locks), "waiting_sessions", "waiting_sessions"),
        "oldest_xact_s": worst(oldest_snapshot(sessions), "age_s", "oldest_xact_s"),
        "max_dead_rows": worst(stats, "n_dead_tup", "max_dead_rows"), "max_lag_s": worst(lag, "replay_lag_s", "max_lag_s"),
    }
    return _stacked(*signals.values()).groupBy("interval_start").agg(
        F.coalesce(F.max("probes"), F.lit(0)).alias("probes"), *[F.max(name).alias(name) for name in signals]
    )


def _median(column: str) -> Column:
    """The middle value, or the mean of the middle two rounded down."""
    return F.floor(F.percentile(column, 0.5)).cast("bigint")


def drill_reports(
    plans: DataFrame, probes: DataFrame, locks: DataFrame, lag: DataFrame, stats: DataFrame, until: dt.datetime = DEFAULT_UNTIL
) -> DataFrame:
    """One row per plan with a valid window: the query that slowed down most in it, and the worst waits, lag and dead rows.

    A query's slowdown compares its median latency in the window with that of all probes before
    ``until``.  Drills that share a window are measured once, and cluster samples are reduced to
    one row per moment before they meet the windows.
    """
    v, window = F.col("v"), ["window_start", "window_end"]
    read = parse_plans(plans).where("parsed").select(
        "plan_id", as_text(at(v, "$.fault.scenario")).alias("scenario"), as_text(at(v, "$.environment.window")).alias("window")
    )
    drills = with_window_bounds(read).where("window_start is not null").drop("window")
    windows = drills.select(*window).distinct()

    timed = distinct_probes(probes).select("sampled_at", "query_name", "latency_ms")
    usual = timed.where(F.col("sampled_at") < F.lit(until).cast("timestamp")).groupBy("query_name").agg(_median("latency_ms").alias("base"))
    measured = attach_to_windows(timed, windows).groupBy(*window, "query_name").agg(F.count(F.lit(1)).alias("probes"), _median("latency_ms").alias("now"))
    slowdown = measured.join(usual, "query_name", "left").withColumn("ratio", floor_ratio(F.col("now"), F.col("base")))
    ranked = F.when(F.col("ratio").isNotNull(), F.struct((-F.col("ratio")).alias("order"), "query_name", "ratio"))
    slowest = slowdown.groupBy(*window).agg(F.sum("probes").alias("probes"), F.min(ranked).alias("worst"))

    moments = _stacked(
        waiting_count(locks).select("sampled_at", F.col("waiting_sessions").alias("max_waiting")),
        lag.groupBy("sampled_at").agg(F.max("replay_lag_s").alias("max_lag_s")),
        stats.groupBy("sampled_at").agg(F.max("n_dead_tup").alias("max_dead_rows")),
    )
    names = ["max_waiting", "max_lag_s", "max_dead_rows"]
    state = attach_to_windows(moments, windows).groupBy(*window).agg(*[F.max(name).alias(name) for name in names])
    found = drills.join(slowest, window, "left").join(state, window, "left")
    return found.select(
        "plan_id", "scenario", *window, F.coalesce("probes", F.lit(0)).alias("probes"), F.col("worst.query_name").alias("worst_query"),
        F.col("worst.ratio").alias("worst_ratio"), *names,
    )
