"""Streaming jobs over the probe feed: dedup, interval metrics, tagging, incident spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions import seconds_between
from opslens.operators import drills
from opslens.operators.latency import latency_baseline, spans_of, tag_probes
from opslens.streaming.sink import BatchLog, ClosingTable, run_available

# Probes may arrive up to a few hours late; state is kept this long past the watermark.
LATENESS = "6 hours"


def dedup_stream(probes: DataFrame, lateness: str = LATENESS, ts: str = "sampled_at") -> DataFrame:
    """Drop repeated deliveries of a probe_id seen within the watermark delay."""
    return probes.withWatermark(ts, lateness).dropDuplicatesWithinWatermark(["probe_id"])


def dedup_probes(spark: SparkSession, probes: DataFrame, base: str) -> DataFrame:
    """Append each probe once to a parquet table; a restart resumes from the checkpoint."""
    out = dedup_stream(probes, ts="received_at")
    run_available(out, f"{base}/checkpoint", "append", sink_path=f"{base}/probes")
    return spark.read.schema(probes.schema).parquet(f"{base}/probes")


def interval_metrics(probes: DataFrame, every_seconds: int = 30) -> DataFrame:
    """Per epoch-aligned interval and query: probes, non-NULL latencies, p95 and max."""
    win = F.window("sampled_at", f"{every_seconds} seconds")
    agg = dedup_stream(probes).groupBy(win.alias("w"), "query_name").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count("latency_ms").alias("nonnull"),
        F.percentile("latency_ms", 0.95).alias("p95"),
        F.max("latency_ms").alias("max_ms"),
    )
    return agg.select(
        F.col("w.start").alias("interval_start"), F.col("w.end").alias("interval_end"),
        "query_name", "probes", "nonnull", "p95", "max_ms",
    )


def probe_metrics_per_interval(spark: SparkSession, probes: DataFrame, base: str, every_seconds: int = 30) -> DataFrame:
    """Write the metrics of closed intervals to a table; the result also has those still open."""
    table = ClosingTable(f"{base}/intervals", ["interval_start", "query_name"], "interval_start", "interval_end", LATENESS)
    run_available(interval_metrics(probes, every_seconds), f"{base}/checkpoint", "update", for_each_batch=table.write)
    return table.read(spark)


class LateRows:
    """Keeps rows aside that arrive after the stream has moved on, which its aggregates no longer count.

    A row is late if its time lies over ``lateness`` before the latest one of all earlier batches.
    ``<base>/late/batch=n`` holds the late rows of a batch, ``<base>/latest/batch=n`` how far the
    stream had come after it, so a batch that is run again finds the same rows.
    """

    def __init__(self, base: str, lateness: str, ts: str = "sampled_at"):
        self.late, self.latest, self.lateness, self.ts = BatchLog(f"{base}/late"), BatchLog(f"{base}/latest"), lateness, ts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        known = self.latest.batch(batch.sparkSession, batch_id - 1).first()["latest"] if batch_id else None
        batch = batch.persist()
        try:
            limit = F.lit(known).cast("timestamp") - F.expr(f"interval {self.lateness}")
            self.late.write(batch.where(F.col(self.ts) < limit).withColumn("behind_s", seconds_between(F.col(self.ts), F.lit(known))), batch_id)
            self.latest.write(batch.agg(F.greatest(F.max(self.ts), F.lit(known).cast("timestamp")).alias("latest")), batch_id)
        finally:
            batch.unpersist()


def late_probes(spark: SparkSession, probes: DataFrame, base: str, lateness: str = LATENESS) -> DataFrame:
    """Write probes that arrive too late for the interval metrics to a table; returns it with ``behind_s`` and their ``batch``."""
    rows = LateRows(base, lateness)
    run_available(dedup_stream(probes, ts="received_at"), f"{base}/checkpoint", "append", for_each_batch=rows)
    return rows.late.read(spark)


def latency_slowdown_stream(spark: SparkSession, probes: DataFrame, table: DataFrame, base: str) -> DataFrame:
    """Tag arriving probes against baselines computed once from the table (stream-static join)."""
    baseline = latency_baseline(table)
    tagged = tag_probes(dedup_stream(probes, ts="received_at"), baseline)
    run_available(tagged, f"{base}/checkpoint", "append", sink_path=f"{base}/tagged")
    return spark.read.parquet(f"{base}/tagged").select(
        "probe_id", "run_id", "sampled_at", "query_name", "latency_ms", "baseline_ms", "ratio", "tag"
    )


def incident_spans_stream(
    spark: SparkSession, probes: DataFrame, table: DataFrame, base: str, limit_ms: int = 1000, gap_minutes: int = 5
) -> DataFrame:
    """Session windows of alerting probes on the stream; closed spans go to a parquet table.

    When the run stops, spans still open in the stream's state are the latest ones of
    each query: every alerting probe at or after the end of the query's last closed
    span.  They are computed from the table over that tail only, so the returned table holds every span.
    """
    alerting = dedup_stream(probes).filter(F.col("latency_ms") >= limit_ms)
    run_available(spans_of(alerting, gap_minutes), f"{base}/checkpoint", "append", sink_path=f"{base}/spans")
    closed = spark.read.schema(spans_of(table, gap_minutes).schema).parquet(f"{base}/spans")
    cutoff = closed.groupBy("query_name").agg(F.max("span_end").alias("_cut"))
    tail_rows = table.filter(F.col("latency_ms") >= limit_ms).join(cutoff, "query_name", "left").filter(
        F.col("_cut").isNull() | (F.col("sampled_at") >= F.col("_cut"))
    ).drop("_cut").dropDuplicates(["probe_id"])
    return closed.unionByName(spans_of(tail_rows, gap_minutes))


class RecoveryWatch:
    """Follows every drill run through its closed ticks and writes after each batch how far it has come.

    Ticks close in the order of time, so what is known of a run is enough to go on with the next ones.
    """

    def __init__(self, base: str, health: Callable[[DataFrame], DataFrame]):
        self.ticks = ClosingTable(f"{base}/ticks", ["run_id", "tick_start"], "tick_start", "tick_end", LATENESS)
        self.runs, self.health = BatchLog(f"{base}/runs"), health

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.ticks.write(batch, batch_id)
        closed = self.health(self.ticks.closed.batch(spark, batch_id, batch.schema))
        self.runs.write(drills.follow_runs(closed, self.runs.batch(spark, batch_id - 1) if batch_id else None), batch_id)

    def verdicts(self, spark: SparkSession) -> DataFrame:
        """The state of all runs, as of the closed ticks and then of those still open."""
        last = self.runs.last(spark)
        return drills.recovery_verdicts(drills.follow_runs(self.health(self.ticks.open.batch(spark, last)), self.runs.batch(spark, last)))


def recovery_stream(
    spark: SparkSession, probes: DataFrame, table: DataFrame, stats: DataFrame, sessions: DataFrame,
    locks: DataFrame, base: str, every_seconds: int = 30,
) -> DataFrame:
    """Recovery per drill run from the probe stream, one observation per fixed tick.

    A tick holds the worst slowdown against baselines computed once from the table.  Recovery is
    the first healthy tick after the first degraded one, judged by the following tick; it is
    written while the stream runs, as soon as those ticks are closed.
    """
    ticks = drills.tick_stats(dedup_stream(probes), latency_baseline(table), every_seconds)
    watch = RecoveryWatch(base, lambda closed: drills.tick_health(closed, stats, sessions, locks))
    run_available(ticks, f"{base}/checkpoint", "update", for_each_batch=watch)
    return watch.verdicts(spark)
