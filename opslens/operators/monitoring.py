"""Snapshot analytics over the session, lock, table-health and replication views.

Every snapshot table carries ``sampled_at``; a query about "the current state" is
a query per snapshot.  Per-key latest rows use ``max_by`` aggregates (combined
map-side) rather than a window over all samples; session rows are reduced to one
pick per (snapshot, pid) before any join, and both sides of the lock pairing are
counted per (snapshot, pid, object) first, so a hot relation costs the number of
distinct pid pairs, never the product of raw lock rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions import dead_pct, dead_ratio, minute_of, seconds_between
from opslens.operators.asof import asof_join
from opslens.operators.blocking import roots

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=UTC)
# Application names of the sessions a drill starts.
DRILL_APPS = (
    "drill_holder", "drill_worker_1", "drill_worker_2", "drill_worker_3", "drill_worker_4",
    "drill_ddl_1", "drill_ddl_2",
)
STATS_KEY = ["node_name", "schemaname", "relname"]


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def _micros_since(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


# --- sessions -------------------------------------------------------------------

def stale_drill_sessions(sessions: DataFrame, prefix: str = "drill_") -> DataFrame:
    """Per snapshot: sessions whose application name starts with the literal prefix, and holders."""
    app = F.col("application_name")
    return sessions.groupBy("sampled_at").agg(
        F.count_if(app.startswith(prefix)).alias("drill_sessions"),
        F.count_if(app == f"{prefix}holder").alias("holders"),
    )


def session_report(
    sessions: DataFrame, names: Sequence[str] = DRILL_APPS, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Drill sessions of each node's latest snapshot at or before ``as_of``, with ages."""
    upto = sessions.filter(F.col("sampled_at") <= _ts(as_of))
    latest = upto.groupBy("node_name").agg(F.max("sampled_at").alias("sampled_at"))
    picked = upto.filter(F.col("application_name").isin(list(names))).join(latest, ["node_name", "sampled_at"])
    return picked.select(
        "node_name",
        "sampled_at",
        "pid",
        "application_name",
        "state",
        seconds_between(F.col("xact_start"), F.col("sampled_at")).alias("xact_age_s"),
        seconds_between(F.col("query_start"), F.col("sampled_at")).alias("query_age_s"),
    ).orderBy(F.col("xact_age_s").desc_nulls_last())


def sessions_by_name_or_text(sessions: DataFrame, app: str = "drill_holder", text: str = "vacuum") -> DataFrame:
    """Session rows of one application, or whose query holds a text (in any case)."""
    mentions = F.lower("query").contains(F.lower(F.lit(text)))
    return sessions.filter((F.col("application_name") == app) | mentions).select(
        "sampled_at", "node_name", "pid", "state", "application_name", "backend_xmin",
        seconds_between(F.col("query_start"), F.col("sampled_at")).alias("run_s"),
        F.substring("query", 1, 80).alias("query_head"),
    )


def vacuum_blockers(stats: DataFrame, sessions: DataFrame, min_dead: int = 10_000, minutes: float = 5) -> DataFrame:
    """Bloated tables with the oldest long transaction on their node, which keeps dead rows from being reclaimed.

    Sessions are reduced to the oldest transaction of each snapshot before tables look theirs up.
    """
    age_us = _micros_since(F.col("xact_start"), F.col("sampled_at"))
    oldest = F.when(age_us > int(minutes * 60_000_000), F.struct(
        "xact_start", F.col("pid").isNull().alias("no_pid"), "pid", F.col("application_name").isNull().alias("no_app"), "application_name",
    ))
    snapshots = sessions.groupBy("node_name", F.col("sampled_at").alias("snapshot_at")).agg(F.min(oldest).alias("blocker"))
    bloated = stats.filter(F.col("n_dead_tup") > min_dead).select(
        "sampled_at", "node_name", "schemaname", "relname", "n_dead_tup", "last_autovacuum"
    )
    found = asof_join(bloated, snapshots, "sampled_at", "snapshot_at", ["snapshot_at", "blocker"], by=["node_name"])
    return found.select(
        *bloated.columns, "snapshot_at", F.col("blocker.pid").alias("blocker_pid"),
        F.col("blocker.application_name").alias("blocker_app"),
        seconds_between(F.col("blocker.xact_start"), F.col("snapshot_at")).alias("xact_age_s"),
    )


def connection_pct(sessions: DataFrame, max_connections: int = 200, limit_pct: float = 80) -> DataFrame:
    """Sessions per node and snapshot as a percentage of the connection limit."""
    counts = sessions.groupBy("sampled_at", "node_name").agg(F.count(F.lit(1)).alias("sessions"))
    pct = F.round(F.lit(100.0) * F.col("sessions") / F.lit(max_connections)).cast("double")
    return counts.select("sampled_at", "node_name", "sessions", pct.alias("pct"), (pct > limit_pct).alias("over_limit"))


def oldest_snapshot(sessions: DataFrame) -> DataFrame:
    """Per node and snapshot: the oldest open transaction start and its session."""
    open_txn = F.when(F.col("xact_start").isNotNull(), F.struct("xact_start", "pid"))
    per = sessions.groupBy("sampled_at", "node_name").agg(F.min(open_txn).alias("_o"))
    return per.select(
        "sampled_at",
        "node_name",
        F.col("_o.xact_start").alias("oldest_xact_start"),
        F.col("_o.pid").alias("holder_pid"),
        seconds_between(F.col("_o.xact_start"), F.col("sampled_at")).alias("age_s"),
    )


def long_transactions(sessions: DataFrame, minutes: float = 5) -> DataFrame:
    """Session rows whose open transaction is older than ``minutes`` (any state)."""
    age = _micros_since(F.col("xact_start"), F.col("sampled_at"))
    rows = sessions.filter(F.col("xact_start").isNotNull() & (age > F.lit(int(minutes * 60_000_000))))
    return rows.select(
        "sampled_at",
        "node_name",
        "pid",
        "state",
        "application_name",
        seconds_between(F.col("xact_start"), F.col("sampled_at")).alias("xact_age_s"),
        F.coalesce(F.col("state") == "idle in transaction", F.lit(False)).alias("idle_in_txn"),
    )


def idle_in_transaction_count(sessions: DataFrame, minutes: float = 5) -> DataFrame:
    """Per snapshot: sessions idle in a transaction for longer than ``minutes``."""
    return (
        long_transactions(sessions, minutes)
        .groupBy("sampled_at")
        .agg(F.count_if("idle_in_txn").alias("idle_in_txn"))
    )


def slow_active_queries(sessions: DataFrame, seconds: float = 3) -> DataFrame:
    """Active queries running longer than ``seconds``, longest first, with their first 60 characters."""
    run = _micros_since(F.col("query_start"), F.col("sampled_at"))
    rows = sessions.filter((F.col("state") == "active") & (run > F.lit(int(seconds * 1_000_000))))
    return rows.select(
        "sampled_at",
        "node_name",
        "pid",
        "application_name",
        seconds_between(F.col("query_start"), F.col("sampled_at")).alias("run_s"),
        F.substring("query", 1, 60).alias("query_head"),
    ).orderBy(F.col("run_s").desc())


# --- table health ---------------------------------------------------------------

def latest_per_key(df: DataFrame, key: Sequence[str], ts: str = "sampled_at") -> DataFrame:
    """The row with the greatest ``ts`` per key, as a map-side combinable ``max_by``."""
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(ts)).alias("_r"))
    return picked.select(*key, "_r.*").select(*df.columns)


def table_health_report(
    stats: DataFrame, schema: str | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """Latest health row of each table (optionally of one schema and some names)."""
    rows = stats
    if schema is not None:
        rows = rows.filter(F.col("schemaname") == schema)
    if names is not None:
        rows = rows.filter(F.col("relname").isin(list(names)))
    return latest_per_key(rows, STATS_KEY)


def bloat_candidates(stats: DataFrame, min_dead: int = 10000) -> DataFrame:
    """Tables whose latest sample has more than ``min_dead`` dead rows, worst first."""
    latest = latest_per_key(stats, STATS_KEY)
    return latest.filter(F.col("n_dead_tup") > min_dead).select(
        *STATS_KEY,
        "n_live_tup",
        "n_dead_tup",
        dead_pct(F.col("n_live_tup"), F.col("n_dead_tup")).alias("dead_pct"),
        "last_autovacuum",
    ).orderBy(F.col("n_dead_tup").desc())


def dead_ratio_report(stats: DataFrame) -> DataFrame:
    """Both dead-row share formulas for every health sample."""
    return stats.select(
        "sampled_at",
        *STATS_KEY,
        dead_ratio(F.col("n_live_tup"), F.col("n_dead_tup")).alias("dead_ratio"),
        dead_pct(F.col("n_live_tup"), F.col("n_dead_tup")).alias("dead_pct"),
    )


def table_stat_deltas(stats: DataFrame) -> DataFrame:
    """Dead-row change of each table since its previous and its first sample."""
    w = Window.partitionBy(*STATS_KEY).orderBy("sampled_at")
    first = Window.partitionBy(*STATS_KEY).orderBy("sampled_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stats.select(
        "sampled_at",
        *STATS_KEY,
        "n_dead_tup",
        (F.col("n_dead_tup") - F.lag("n_dead_tup").over(w)).alias("delta_prev"),
        (F.col("n_dead_tup") - F.first("n_dead_tup").over(first)).alias("delta_first"),
        (F.col("autovacuum_count") - F.lag("autovacuum_count").over(w)).alias("vacuums_since_prev"),
    )


# --- replication ----------------------------------------------------------------

def max_replica_lag(lag: DataFrame, limit_s: float = 60) -> DataFrame:
    """Worst replay lag per minute across standbys, 0 when none was measured."""
    per = lag.groupBy(minute_of(F.col("sampled_at")).alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"), F.coalesce(F.max("replay_lag_s"), F.lit(0.0)).alias("max_lag_s")
    )
    return per.withColumn("over_limit", F.col("max_lag_s") > limit_s)


# --- locks ----------------------------------------------------------------------

def session_pick(sessions: DataFrame) -> DataFrame:
    """One session row per (snapshot, pid): earliest query_start, then smallest application name."""
    best = F.min(F.struct("query_start", "application_name", "xact_start"))
    return sessions.groupBy("sampled_at", "pid").agg(best.alias("_s")).select(
        "sampled_at",
        "pid",
        F.col("_s.application_name").alias("application_name"),
        F.col("_s.query_start").alias("query_start"),
        F.col("_s.xact_start").alias("xact_start"),
    )


def waiting_sessions(sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """Per snapshot, sessions with a not-granted lock: lock count and query wait time."""
    waiting = locks.filter(~F.col("granted")).groupBy("sampled_at", "pid").agg(
        F.count(F.lit(1)).alias("waiting_locks")
    )
    joined = waiting.join(session_pick(sessions), ["sampled_at", "pid"])
    return joined.select(
        "sampled_at",
        "pid",
        "waiting_locks",
        "application_name",
        seconds_between(F.col("query_start"), F.col("sampled_at")).alias("wait_s"),
    )


def exclusive_holders(sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """Per snapshot, sessions holding granted locks of an exclusive mode, longest held first."""
    held = locks.filter(F.col("granted") & F.col("mode").contains("Exclusive"))
    per = held.groupBy("sampled_at", "pid").agg(
        F.array_sort(F.collect_set("mode")).alias("modes"),  # at most the seven lock modes
        F.count_distinct("relation").alias("relations"),
    )
    joined = per.join(session_pick(sessions), ["sampled_at", "pid"])
    return joined.select(
        "sampled_at",
        "pid",
        "modes",
        "relations",
        "application_name",
        seconds_between(F.col("xact_start"), F.col("sampled_at")).alias("hold_s"),
    ).orderBy(F.col("hold_s").desc_nulls_last())


def waiting_count(locks: DataFrame) -> DataFrame:
    """Per lock snapshot: distinct waiting sessions and waiting lock rows."""
    waiting = ~F.col("granted")
    return locks.groupBy("sampled_at").agg(
        F.count_distinct(F.when(waiting, F.col("pid"))).alias("waiting_sessions"),
        F.count_if(waiting).alias("waiting_locks"),
    )


def wait_chain(locks: DataFrame, strict: bool = True) -> DataFrame:
    """Who blocks whom per snapshot: waiting lock rows paired with held ones on the same object.

    Each side is first counted per (snapshot, pid, locktype[, relation]); the pair
    count of a (waiter, blocker) is the product of the two counts.
    """
    obj = ["sampled_at", "locktype"] + (["relation"] if strict else [])

    def side(granted: bool, prefix: str) -> DataFrame:
        rows = locks.filter(F.col("granted") == granted)
        return rows.groupBy(*obj, "pid").agg(F.count(F.lit(1)).alias(f"{prefix}_n")).withColumnRenamed(
            "pid", f"{prefix}_pid"
        )

    w = side(False, "waiting").alias("w")
    h = side(True, "blocking").alias("h")
    cond = [F.col(f"w.{c}").eqNullSafe(F.col(f"h.{c}")) for c in obj]
    cond.append(F.col("w.waiting_pid") != F.col("h.blocking_pid"))
    pairs = w.join(h, cond)
    relation = F.col("w.relation") if strict else F.lit(None).cast("bigint")
    return pairs.select(
        F.col("w.sampled_at").alias("sampled_at"),
        "waiting_pid",
        "blocking_pid",
        F.col("w.locktype").alias("locktype"),
        relation.alias("relation"),
        (F.col("waiting_n") * F.col("blocking_n")).alias("pairs"),
    )


def root_blockers(locks: DataFrame) -> DataFrame:
    """Roots of the blocking trees per snapshot with the sessions they hold up and the chain depth.

    Each snapshot is looked at on its own: it holds no more locks than the server's lock table has room for.
    """
    thing = F.xxhash64("locktype", F.coalesce(F.col("relation").cast("string"), F.lit("none"))).alias("object")
    rows = locks.select("sampled_at", "pid", thing, "granted").dropna()
    snapshots = rows.groupBy("sampled_at").agg(F.collect_set(F.struct("pid", "object", "granted")).alias("locks"))
    found = F.udf(roots, "array<struct<root_pid: bigint, blocked_sessions: bigint, depth: int>>")
    return snapshots.select("sampled_at", F.inline(found("locks.pid", "locks.object", "locks.granted")))
