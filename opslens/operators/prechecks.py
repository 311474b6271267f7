"""The checks before a drill: would the cluster's state at its start have let it begin?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslens.operators.drills import attach_to_windows
from opslens.plans.documents import plan_windows

CONNECTION_LIMIT_PCT = 80
LAG_LIMIT_S = 60
OPEN_LIMIT_US = 5 * 60 * 1_000_000


def state_at(times: DataFrame, at: str, snapshots: DataFrame, by: str = "node_name") -> DataFrame:
    """``times`` with one row for every node: its latest snapshot at or before ``at``.

    ``snapshots`` has one row for each node and ``sampled_at``.  It holds until the node's next
    one, so the lookup is a join of times with intervals; nodes without an earlier snapshot
    give no row.
    """
    end = times.agg(F.timestamp_micros(F.unix_micros(F.max(at)) + 1)).scalar()
    following = F.lead("sampled_at").over(Window.partitionBy(by).orderBy("sampled_at"))
    held = snapshots.withColumn("window_end", F.least(F.coalesce(following, end), end)).withColumnRenamed("sampled_at", "window_start")
    return attach_to_windows(times, held, ts=at)


def drill_precheck(plans: DataFrame, sessions: DataFrame, lag: DataFrame, max_connections: int = 200) -> DataFrame:
    """Per plan with a valid window: connection use, lag and forgotten transactions at its start, and a verdict.

    Each node counts with all rows of its latest snapshot.  Too many connections or too much lag
    abort the drill; sessions idle in a transaction for over five minutes give a warning.
    """
    starts = plan_windows(plans).where("window_start is not null").select("plan_id", F.col("window_start").alias("start"))
    open_us = F.unix_micros("sampled_at") - F.unix_micros("xact_start")
    forgotten = (F.col("state") == "idle in transaction") & (open_us > OPEN_LIMIT_US)
    per_node = sessions.groupBy("node_name", "sampled_at").agg(
        F.round(F.lit(100.0) * F.count(F.lit(1)) / F.lit(max_connections)).alias("pct"), F.count_if(forgotten).alias("forgotten")
    )
    used = state_at(starts, "start", per_node).groupBy("plan_id").agg(F.max("pct").alias("pct"), F.sum("forgotten").alias("forgotten"))
    delays = lag.groupBy("node_name", "sampled_at").agg(F.max("replay_lag_s").alias("lag_s"))
    behind = state_at(starts, "start", delays).groupBy("plan_id").agg(F.max("lag_s").alias("lag_s"))
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind)
    state = starts.join(used, "plan_id", "left").join(behind, "plan_id", "left").select(
        "plan_id", F.col("start").alias("window_start"), zero("pct", "double").alias("connection_pct"),
        zero("lag_s", "double").alias("max_lag_s"), zero("forgotten", "bigint").alias("long_transactions"),
    )
    stop = (F.col("connection_pct") > CONNECTION_LIMIT_PCT) | (F.col("max_lag_s") > LAG_LIMIT_S)
    return state.withColumn("verdict", F.when(stop, "abort").when(F.col("long_transactions") > 0, "warn").otherwise("pass"))
