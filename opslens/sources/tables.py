"""Declared schemas of the drill tables and readers that use them.

Reading with a declared schema skips schema inference (one footer read per file
on a 100 TB table is real time) and fixes the column types every operator
relies on: ids are bigint, money is decimal(18,2), times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tenant_orders": _schema(
        ("order_id", T.LongType()), ("tenant_id", T.IntegerType()), ("customer_id", T.LongType()),
        ("status", T.StringType()), ("region", T.StringType()), ("region_id", T.IntegerType()),
        ("amount", _MONEY), ("created_at", _TS), ("updated_at", _TS), ("filler", T.StringType()),
    ),
    "order_lines": _schema(
        ("item_id", T.LongType()), ("order_id", T.LongType()), ("sku_id", T.LongType()),
        ("qty", T.IntegerType()), ("price", _MONEY), ("updated_at", _TS), ("filler", T.StringType()),
    ),
    "order_versions": _schema(
        ("change_id", T.LongType()), ("order_id", T.LongType()), ("op", T.StringType()),
        ("txn_id", T.LongType()), ("status", T.StringType()), ("amount", _MONEY),
        ("region", T.StringType()), ("changed_at", _TS), ("received_at", _TS),
    ),
    "probe_latency": _schema(
        ("probe_id", T.LongType()), ("run_id", T.StringType()), ("sampled_at", _TS),
        ("session_id", T.LongType()), ("query_name", T.StringType()), ("latency_ms", T.LongType()),
        ("received_at", _TS),
    ),
    "session_samples": _schema(
        ("sampled_at", _TS), ("node_name", T.StringType()), ("pid", T.LongType()),
        ("usename", T.StringType()), ("application_name", T.StringType()), ("state", T.StringType()),
        ("backend_xmin", T.LongType()), ("xact_start", _TS), ("query_start", _TS),
        ("query", T.StringType()),
    ),
    "lock_samples": _schema(
        ("sampled_at", _TS), ("pid", T.LongType()), ("locktype", T.StringType()),
        ("relation", T.LongType()), ("mode", T.StringType()), ("granted", T.BooleanType()),
    ),
    "table_stats_samples": _schema(
        ("sampled_at", _TS), ("node_name", T.StringType()), ("schemaname", T.StringType()),
        ("relname", T.StringType()), ("n_live_tup", T.LongType()), ("n_dead_tup", T.LongType()),
        ("vacuum_count", T.LongType()), ("autovacuum_count", T.LongType()),
        ("analyze_count", T.LongType()), ("autoanalyze_count", T.LongType()),
        ("last_autovacuum", _TS), ("last_autoanalyze", _TS),
    ),
    "replica_lag": _schema(
        ("sampled_at", _TS), ("node_name", T.StringType()), ("state", T.StringType()),
        ("replay_lag_s", T.DoubleType()),
    ),
    "relation_catalog": _schema(
        ("oid", T.LongType()), ("relname", T.StringType()), ("relnamespace", T.LongType()),
        ("relkind", T.StringType()), ("table_bytes", T.LongType()), ("index_bytes", T.LongType()),
        ("total_bytes", T.LongType()),
    ),
    "namespace_catalog": _schema(("oid", T.LongType()), ("nspname", T.StringType())),
    "workload_log": _schema(
        ("line_id", T.LongType()), ("log_file", T.StringType()), ("line", T.StringType()),
    ),
    "explain_captures": _schema(
        ("capture_id", T.LongType()), ("run_id", T.StringType()), ("sampled_at", _TS),
        ("query_name", T.StringType()), ("plan", T.StringType()),
    ),
    "fault_plans": _schema(("plan_id", T.LongType()), ("path", T.StringType()), ("doc", T.StringType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one drill table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one drill table as a file stream with its declared schema.

    A table stored as a folder ``<data_dir>/<name>.parquet/`` is streamed as is: each
    new part file arrives as new input.  A table stored as a single file is streamed
    from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
