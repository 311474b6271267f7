"""Streaming jobs over the replication-lag samples and the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.streaming.sink import BatchLog, ClosingTable, run_available

# Changes arrive up to 6 hours late; keep state a little longer.
CHANGE_LATENESS = "7 hours"
KNOWN_OPS = ["insert", "update", "delete"]


def lag_per_minute_node(lag: DataFrame) -> DataFrame:
    """Stream: worst lag per (minute, node), updated as samples arrive."""
    agg = lag.withWatermark("sampled_at", "1 hour").groupBy(
        F.window("sampled_at", "1 minute").alias("w"), "node_name"
    ).agg(F.max("replay_lag_s").alias("max_lag_s"))
    return agg.select(F.col("w.start").alias("minute"), "node_name", "max_lag_s")


def lag_breaches(spark: SparkSession, lag: DataFrame, base: str, limit_s: float = 30) -> DataFrame:
    """Append an abort signal whenever a node's worst lag in a minute rises above the limit; return one row per minute."""
    signals = BatchLog(f"{base}/signals")
    append = lambda batch, batch_id: signals.write(batch.where(F.col("max_lag_s") > limit_s), batch_id)
    run_available(lag_per_minute_node(lag), f"{base}/checkpoint", "update", for_each_batch=append)
    return signals.read(spark).groupBy("minute").agg(
        F.max("max_lag_s").alias("max_lag_s"), F.count_distinct("node_name").alias("nodes")
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Stream: distinct changes per (minute written, op, order)."""
    fresh = changes.withWatermark("changed_at", CHANGE_LATENESS).dropDuplicatesWithinWatermark(["change_id"])
    agg = fresh.groupBy(F.window("changed_at", "1 minute").alias("w"), "op", "order_id").agg(
        F.count(F.lit(1)).alias("changes")
    )
    return agg.select(F.col("w.start").alias("minute"), F.col("w.end").alias("minute_end"), "op", "order_id", "changes")


def order_change_rate(spark: SparkSession, changes: DataFrame, base: str) -> DataFrame:
    """Per minute and op: changes and distinct orders, from a table of closed minutes and those still open."""
    table = ClosingTable(f"{base}/changes", ["minute", "op", "order_id"], "minute", "minute_end", CHANGE_LATENESS)
    run_available(change_counts(changes), f"{base}/checkpoint", "update", for_each_batch=table.write)
    return table.read(spark).groupBy("minute", "op").agg(
        F.sum("changes").cast("bigint").alias("changes"), F.count(F.lit(1)).alias("orders")
    )


def _winner_order() -> F.Column:
    return F.struct("changed_at", "change_id")


class OrderMerge:
    """foreachBatch merge of change-feed batches into a current-orders table.

    Each batch writes its quarantined rows (unknown op) and, per order, its winning
    version (greatest changed_at, then change_id) to batch logs.  The winner over all
    batches is again the maximum, so late changes, redeliveries and replays of a
    batch leave the table unchanged.
    """

    def __init__(self, base: str):
        self.winners = BatchLog(f"{base}/winners")
        self.quarantine = BatchLog(f"{base}/quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        known = F.coalesce(F.col("op").isin(KNOWN_OPS), F.lit(False))
        self.quarantine.write(batch.filter(~known), batch_id)
        win = batch.filter(known).groupBy("order_id").agg(
            F.max_by(F.struct("op", "status", "amount", "region", "changed_at", "change_id"), _winner_order()).alias("_w")
        )
        self.winners.write(win.select("order_id", "_w.*"), batch_id)

    def current(self, spark: SparkSession, initial: DataFrame) -> DataFrame:
        """The current-orders table: initial rows overridden by winning versions, deletes removed."""
        cols = ["op", "status", "amount", "region", "changed_at", "change_id"]
        logged = self.winners.read(spark)
        win = logged.groupBy("order_id").agg(F.max_by(F.struct(*cols), _winner_order()).alias("_w")).select(
            "order_id", "_w.*"
        )
        untouched = initial.select("order_id", "status", "amount", "region").join(
            win.select("order_id"), "order_id", "left_anti"
        ).select(
            "order_id", "status", "amount", "region",
            F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"),
        )
        applied = win.filter(F.col("op") != "delete").select(
            "order_id", "status", "amount", "region", "changed_at", "change_id"
        )
        return applied.unionByName(untouched)


def ingest_order_changes(spark: SparkSession, initial: DataFrame, changes: DataFrame, base: str) -> DataFrame:
    """Stream the change feed into the current-orders table and write a snapshot of it."""
    fresh = changes.withWatermark("received_at", CHANGE_LATENESS).dropDuplicatesWithinWatermark(["change_id"])
    merge = OrderMerge(base)
    run_available(fresh, f"{base}/checkpoint", "append", for_each_batch=merge)
    snapshot = f"{base}/current"
    merge.current(spark, initial).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)
