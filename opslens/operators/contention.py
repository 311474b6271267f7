"""Tables that sessions wait for, and who blocks them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blocking_sessions(locks: DataFrame) -> DataFrame:
    """Distinct ``sampled_at``, ``relation`` and ``pid`` of sessions that hold a lock another session waits for.

    A holder blocks someone unless it is the only one that waits, which the smallest and the
    greatest waiting pid tell.  So waiting and holding sessions are never paired with each other.
    """
    named = locks.where("relation is not null")
    waiting = named.where("not granted").groupBy("sampled_at", "locktype", "relation").agg(F.min("pid").alias("low"), F.max("pid").alias("high"))
    held = named.where("granted").select("sampled_at", "locktype", "relation", "pid").distinct()
    blocking = held.join(waiting, ["sampled_at", "locktype", "relation"]).where("pid != low or pid != high")
    return blocking.select("sampled_at", "relation", "pid").distinct()


def table_lock_contention(locks: DataFrame, sessions: DataFrame, relations: DataFrame, namespaces: DataFrame) -> DataFrame:
    """One row per relation that any session waited for: how often, the worst moment, and the application that blocks it most."""
    waits = locks.where("not granted and relation is not null").select("sampled_at", "relation", "pid").distinct()
    moments = waits.groupBy("relation", "sampled_at").agg(F.count(F.lit(1)).alias("waiting"))
    worst = F.min(F.struct((-F.col("waiting")).alias("order"), "sampled_at"))
    tables = moments.groupBy("relation").agg(
        F.sum("waiting").alias("waits"), F.count(F.lit(1)).alias("snapshots"), F.max("waiting").alias("max_waiting"), worst.alias("worst")
    )
    names = sessions.select("sampled_at", "pid", "application_name").distinct()
    blocked = blocking_sessions(locks).join(names, ["sampled_at", "pid"]).groupBy("relation", "application_name").agg(F.count(F.lit(1)).alias("times"))
    top = blocked.where("application_name is not null").groupBy("relation").agg(
        F.min(F.struct((-F.col("times")).alias("order"), "application_name")).alias("top")
    )
    catalog = relations.select(F.col("oid").alias("relation"), "relname", "relnamespace").join(
        namespaces.select(F.col("oid").alias("relnamespace"), F.col("nspname").alias("schema_name")), "relnamespace", "left"
    )
    return tables.join(catalog, "relation", "left").join(top, "relation", "left").select(
        "relation", "schema_name", "relname", "waits", "snapshots", "max_waiting", F.col("worst.sampled_at").alias("worst_at"),
        F.col("top.application_name").alias("top_blocker"),
    )
