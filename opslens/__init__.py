"""opslens: operational analytics for fault drills of a sharded SQL database, on Spark.

The package turns the snapshots a database exposes while it is being drilled
(sessions, locks, table health, replication lag, probe latencies, change feeds,
workload logs and drill plan documents) into DataFrame jobs: skew diagnosis,
row-version accounting, wait chains, alert levels, recovery and grading, and
plan-document checks.  Everything is expressed with DataFrame/SQL expressions so
Catalyst can push filters into the parquet scans, prune columns and plan the
shuffles; nothing is collected to the Spark driver.

Layout:
    sources/    typed readers for the input tables and raw text
    functions/  reusable column expressions (tags, levels, buckets, ages)
    operators/  DataFrame -> DataFrame operators, one module per family
    plans/      drill plan documents (JSON text) checked and flattened
    streaming/  Structured Streaming jobs sharing expressions with batch twins
    jobs/       ready-to-run jobs of (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
