"""Sinks and runners for the streaming jobs.

``BatchLog`` is an append-only table of micro-batch outputs: batch ``n`` goes to
``<path>/batch=n`` and a retried batch overwrites its own folder, so a restart
after a failure never writes a batch twice.  ``ClosingTable`` keeps the results of an
aggregate over intervals and writes each interval once, when it is closed.
``availableNow`` runs process what has arrived and stop, the way a scheduled job
consumes a feed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class BatchLog:
    """An idempotent per-micro-batch log table under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.path).parquet(f"{self.path}/batch=*")

    def batch(self, spark: SparkSession, batch_id: int, schema=None) -> DataFrame:
        """What one batch wrote."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(f"{self.path}/batch={batch_id}")

    def last(self, spark: SparkSession) -> int:
        """The number of the last batch; it may have written no rows."""
        files = spark.read.parquet(f"{self.path}/batch=*").inputFiles()
        return max(int(re.search(r"/batch=(\d+)/", name).group(1)) for name in files)


class ClosingTable:
    """A table of intervals that are written once they are closed, beside those that may still change.

    An update-mode aggregate sends the new value of every interval it touched.  After each batch
    ``<path>/closed/batch=n`` gets the intervals that ended ``lateness`` before the latest one
    began, which the stream's watermark lets nobody change any more; ``<path>/open/batch=n`` holds
    the others.  A batch reads what the one before it left open and nothing older, and a batch that
    is run again writes the same rows to the same place.
    """

    def __init__(self, path: str, keys: Sequence[str], start: str, end: str, lateness: str):
        self.closed, self.open = BatchLog(f"{path}/closed"), BatchLog(f"{path}/open")
        self.keys, self.start, self.end, self.lateness = list(keys), start, end, lateness

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # or the stream's state would be worked out for each use
        try:
            now = batch
            if batch_id > 0:
                before = self.open.batch(spark, batch_id - 1, batch.schema)
                now = batch.unionByName(before.join(batch.select(*self.keys), self.keys, "left_anti"))
            limit = now.select((F.max(self.start) - F.expr(f"interval {self.lateness}")).alias("limit")).first()["limit"]
            done = F.lit(False) if limit is None else F.col(self.end) <= F.lit(limit)
            self.closed.write(now.where(done), batch_id)
            self.open.write(now.where(~done), batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """All closed intervals, and those that the last batch left open."""
        return self.closed.read(spark, schema).drop("batch").unionByName(self.open.batch(spark, self.open.last(spark), schema))


def run_available(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    sink_path: str | None = None,
    for_each_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Process all input that has arrived, then stop; returns the finished query."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True)
    if for_each_batch is not None:
        query = writer.foreachBatch(for_each_batch).start()
    else:
        query = writer.format("parquet").option("path", sink_path).start()
    query.awaitTermination()
    return query
