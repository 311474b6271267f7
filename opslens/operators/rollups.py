"""Small latency summaries that add up: percentiles of any period without its probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions import day_utc
from opslens.operators.latency import distinct_probes

#: Size of the quantile sketches.  At 2,000 a percentile's rank is wrong by about 0.2 % of all latencies at most.
SKETCH_SIZE = 2000
SCHEMA = "query_name string, interval_start timestamp, samples bigint, max_ms bigint, sketch binary, day date"


def _start_of(ts: str, seconds: int):
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def store_rollups(probes: DataFrame, path: str, every_seconds: int = 30) -> None:
    """Write one summary per query and interval, in a folder for each day; a rerun replaces the days it covers.

    A summary holds the exact count and maximum, and a sketch of the latencies.
    """
    timed = distinct_probes(probes.where("latency_ms is not null").select("probe_id", "query_name", "sampled_at", "latency_ms"))
    per_interval = timed.groupBy("query_name", _start_of("sampled_at", every_seconds).alias("interval_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.max("latency_ms").alias("max_ms"), F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("sketch")
    )
    by_day = per_interval.withColumn("day", day_utc(F.col("interval_start"))).repartition("day", "query_name")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_rollups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def percentiles(rollups: DataFrame, period_seconds: int = 86_400) -> DataFrame:
    """Samples, median, 95th percentile and maximum per query and period, from summaries alone.

    Periods are whole multiples of their length since 1970 and of the summaries' interval.
    """
    merged = rollups.groupBy("query_name", _start_of("interval_start", period_seconds).alias("period_start")).agg(
        F.sum("samples").alias("samples"), F.max("max_ms").alias("max_ms"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    at = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return merged.select("query_name", "period_start", "samples", at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms"), "max_ms")
