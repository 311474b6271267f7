"""Live abort signals: running drills are judged by their own plans' rules as samples arrive.

Session and lag samples are read as one stream.  Its state counts the sessions of every node
and snapshot, so a snapshot that arrives in pieces ends up with the same share as one that
arrives whole.  The plans are read anew for every batch: a plan that is new, or whose rules
changed, is also judged by the samples that came before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.operators.drills import attach_to_windows, compare, lag_rules
from opslens.plans.documents import parse_abort_rules, plan_windows
from opslens.streaming.sink import BatchLog, run_available

CONNECTIONS, LAG = "connections", "lag"
CONNECTION_RULE = r"(?i)^\s*connection\s+count\s*>\s*(\d+(?:\.\d+)?)\s*%\s*max_connections\s*$"
#: What a plan without a rule of its own is judged by: metric, rule, comparison and limit.
DEFAULT_RULES = [
    (LAG, "replication lag > 60s", ">", 60.0),
    (CONNECTIONS, "connection count > 80% max_connections", ">", 80.0),
]
#: How long a snapshot may still grow; its state is one number for each node.
LATENESS = "30 days"


def abort_rules(plans: DataFrame) -> DataFrame:
    """Every plan's lag and connection rules with the time in which they hold.

    Plans without valid window times have none.  A plan that names no rule for a metric gets the
    default one.
    """
    limit = F.regexp_extract("rule", CONNECTION_RULE, 1)
    connections = parse_abort_rules(plans).where(limit != "").select(
        "plan_id", F.lit(CONNECTIONS).alias("rule_metric"), "rule", F.lit(">").alias("op"), limit.cast("double").alias("limit")
    )
    lag = lag_rules(plans).select("plan_id", F.lit(LAG).alias("rule_metric"), "rule", "op", F.col("limit_s").alias("limit"))
    own = connections.union(lag).distinct()
    windows = plan_windows(plans).where("window_start < window_end").select("plan_id", "window_start", "window_end")
    defaults = F.array(*[
        F.struct(*[F.lit(x).alias(c) for x, c in zip(rule, ("rule_metric", "rule", "op", "limit"), strict=True)]) for rule in DEFAULT_RULES
    ])
    usual = windows.select("plan_id", F.inline(defaults)).join(own, ["plan_id", "rule_metric"], "left_anti")
    return windows.join(own.unionByName(usual), "plan_id")


def levels(sessions: DataFrame, lag: DataFrame, max_connections: int = 200, lateness: str = LATENESS) -> DataFrame:
    """Stream of ``metric``, ``sampled_at``, ``node_name`` and ``value``: connection use in percent, and measured lag.

    A snapshot's connection use is sent again whenever more of its sessions arrive; it only grows.
    """
    both = sessions.select(
        F.lit(CONNECTIONS).alias("metric"), "sampled_at", "node_name", F.lit(None).cast("double").alias("measured")
    ).union(lag.where("replay_lag_s is not null").select(F.lit(LAG), "sampled_at", "node_name", "replay_lag_s"))
    counted = both.withWatermark("sampled_at", lateness).groupBy("metric", "sampled_at", "node_name", "measured").count()
    share = F.round(F.lit(100.0) * F.col("count") / F.lit(max_connections))
    value = F.when(F.col("metric") == CONNECTIONS, share).otherwise(F.col("measured"))
    return counted.select("metric", "sampled_at", "node_name", value.alias("value"))


def earliest_breach(found: DataFrame) -> DataFrame:
    """Per plan and rule the first time it was broken, and the largest value that broke it then."""
    first = found.groupBy("plan_id", "rule").agg(F.min(F.struct("aborted_at", (-F.col("value")).alias("value"))).alias("first"))
    return first.select("plan_id", "rule", "first.aborted_at", (-F.col("first.value")).alias("value"))


def breaches(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """The first breach of every rule by samples inside its plan's window."""
    judged = attach_to_windows(samples, rules).where(
        (F.col("metric") == F.col("rule_metric")) & compare(F.col("value"), F.col("op"), F.col("limit"))
    )
    return earliest_breach(judged.withColumnRenamed("sampled_at", "aborted_at"))


class AbortWatch:
    """Judges each batch of levels and appends abort signals to a table below ``base``.

    Levels and rules are logged by batch, so that a batch that is run again after a failure
    writes the same signals in the same place.
    """

    def __init__(self, base: str, plans: Callable[[], DataFrame]) -> None:
        self.plans = plans
        self.levels, self.rules, self.signals = (BatchLog(f"{base}/{name}") for name in ("levels", "rules", "signals"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.levels.write(batch, batch_id)
        self.rules.write(abort_rules(self.plans()), batch_id)
        seen, rules = self.levels.read(spark, batch.schema), self.rules.read(spark)
        found = breaches(seen.where(F.col("batch") == batch_id).drop("batch"), rules.where(F.col("batch") == batch_id).drop("batch"))
        if batch_id > 0:
            of_batch = lambda i: rules.where(F.col("batch") == i).drop("batch")
            new = of_batch(batch_id).join(of_batch(batch_id - 1), ["plan_id", "rule", "window_start", "window_end"], "left_anti")
            if not new.isEmpty():
                found = found.unionByName(breaches(seen.where(F.col("batch") < batch_id).drop("batch"), new))
        self.signals.write(found, batch_id)


def drill_aborts(
    spark: SparkSession, plans: Callable[[], DataFrame], sessions: DataFrame, lag: DataFrame, base: str, max_connections: int = 200
) -> DataFrame:
    """Judge all samples that have arrived and return, per plan and broken rule, ``aborted_at`` and ``value``.

    ``sessions`` and ``lag`` are streams; ``plans`` reads the plan table as it is now.  A later
    call with the same ``base`` goes on where this one stopped.
    """
    watch = AbortWatch(base, plans)
    run_available(levels(sessions, lag, max_connections), f"{base}/checkpoint", "update", for_each_batch=watch)
    return earliest_breach(watch.signals.read(spark))
