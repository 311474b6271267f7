"""When bloat and lock drills recovered, each by the rule of its own type.

A lock drill is over when no session holds the drill's lock any more.  A bloat drill also needs
the table's dead rows to be cleaned up.  The first moment that fits is found by as-of lookups over
the short series of such moments, never by comparing drills with all samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.operators.asof import asof_join
from opslens.plans.documents import as_text, at, parse_plans, with_window_bounds

BLOAT, LOCK = "dead-tuple-bloat", "barrier-lock"
HOLDER_APP = "drill_holder"
#: A table counts as cleaned up below this many dead rows on every node.
DEAD_ROWS_LIMIT = 1000
#: The query whose next run tells whether a recovery is complete, and the minutes below which a drill gets grade 1 and 2.
PROBED_QUERY = {BLOAT: "status_region_agg", LOCK: "region_totals"}
GRADE_MINUTES = {BLOAT: (10, 20), LOCK: (5, 15)}


def next_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, values: list[str], by: Sequence[str] = ()) -> DataFrame:
    """``left`` with ``values`` of the earliest right row at or after its time: an as-of lookup on mirrored time.

    Left rows without a time find nothing.  ``right`` has one row per (``by``, ``right_ts``).
    """
    mirrored = lambda ts: F.timestamp_micros(-F.unix_micros(ts))
    last = F.lit("9000-01-01").cast("timestamp")
    looking = left.withColumn("_mirror", mirrored(F.coalesce(F.col(left_ts), last)))
    found = right.withColumn("_mirror_r", mirrored(F.col(right_ts)))
    return asof_join(looking, found, "_mirror", "_mirror_r", values, by).drop("_mirror")


def free_moments(sessions: DataFrame) -> DataFrame:
    """``free_at``: every snapshot without a session of the drill's holder."""
    held = F.coalesce(F.max(F.col("application_name") == HOLDER_APP), F.lit(False))
    return sessions.groupBy(F.col("sampled_at").alias("free_at")).agg(held.alias("held")).where("not held").select("free_at")


def dirty_spans(stats: DataFrame, limit: int = DEAD_ROWS_LIMIT) -> DataFrame:
    """Per table the times from ``dirty_from`` until ``dirty_until`` in which some node has ``limit`` dead rows or more.

    A node's sample holds until its next one; a span without an end lasts until the year 9000.
    """
    table = ["schemaname", "relname"]
    samples = stats.groupBy(*table, "node_name", "sampled_at").agg(F.max("n_dead_tup").alias("dead"))
    until = F.lead("sampled_at").over(Window.partitionBy(*table, "node_name").orderBy("sampled_at"))
    spans = samples.withColumn("until", F.coalesce(until, F.lit("9000-01-01").cast("timestamp"))).where(F.col("dead") >= limit)
    ordered = Window.partitionBy(*table).orderBy("sampled_at", "until")
    before = F.max("until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    number = F.count_if(F.coalesce(F.col("before") < F.col("sampled_at"), F.lit(True))).over(ordered)
    return spans.withColumn("before", before).withColumn("number", number).groupBy(*table, "number").agg(
        F.min("sampled_at").alias("dirty_from"), F.max("until").alias("dirty_until")
    ).drop("number")


def recovered_at(drills: DataFrame, sessions: DataFrame, stats: DataFrame) -> DataFrame:
    """``drills`` (``scenario``, ``schemaname``, ``relname``, ``window_start``) with ``recovered_at``, NULL if never."""
    table = ["schemaname", "relname"]
    free = free_moments(sessions)
    first = next_join(drills, free, "window_start", "free_at", ["free_at"])
    spans = dirty_spans(stats)
    # The first free moment after each dirty span counts unless the table is dirty again by then.
    following = F.lead("dirty_from").over(Window.partitionBy(*table).orderBy("dirty_from"))
    clean = next_join(spans.withColumn("next_from", following), free.withColumnRenamed("free_at", "clean_at"), "dirty_until", "clean_at", ["clean_at"])
    clean = clean.where("clean_at < coalesce(next_from, timestamp'9000-01-01')")
    state = asof_join(first, spans, "free_at", "dirty_from", ["dirty_until"], by=table)
    state = next_join(state, clean.select(*table, F.col("dirty_until").alias("cleaned"), "clean_at"), "free_at", "cleaned", ["clean_at"], by=table)
    dirty = (F.col("scenario") == BLOAT) & F.coalesce(F.col("free_at") < F.col("dirty_until"), F.lit(False))
    return state.withColumn("recovered_at", F.when(dirty, F.col("clean_at")).otherwise(F.col("free_at"))).drop("free_at", "dirty_until", "clean_at")


def _by_scenario(values: dict) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("scenario"))


def drill_recoveries(plans: DataFrame, sessions: DataFrame, stats: DataFrame, probes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per bloat or lock drill: when it recovered, after how many minutes, how well, and its grade.

    The next run of the drill type's own query gives the verdict: at most twice its baseline is
    ``recovered``, more is ``partial``.
    """
    v = F.col("v")
    read = parse_plans(plans).where("parsed").select(
        "plan_id", as_text(at(v, "$.fault.scenario")).alias("scenario"), as_text(at(v, "$.environment.window")).alias("window"),
        as_text(at(v, "$.fault.parameters.schema")).alias("schemaname"), as_text(at(v, "$.fault.parameters.table")).alias("relname"),
    )
    drills = with_window_bounds(read.where(F.col("scenario").isin(BLOAT, LOCK))).where("window_start is not null")
    done = recovered_at(drills.drop("window", "window_end"), sessions, stats).withColumn("query_name", _by_scenario(PROBED_QUERY))
    runs = probes.where(F.col("latency_ms").isNotNull() & F.col("query_name").isin(*PROBED_QUERY.values()))
    runs = runs.groupBy("query_name", F.col("sampled_at").alias("run_at")).agg(F.min(F.struct("probe_id", "latency_ms")).alias("run"))
    after = F.timestamp_micros(F.unix_micros("recovered_at") + 1)
    judged = next_join(done.withColumn("after", after), runs.withColumn("next_ms", F.col("run.latency_ms")), "after", "run_at", ["next_ms"], by=["query_name"])
    judged = judged.join(baseline.select("query_name", "baseline_ms"), "query_name", "left")
    minutes = F.floor((F.unix_micros("recovered_at") - F.unix_micros("window_start")) / 60_000_000).cast("bigint")
    good, fair = (_by_scenario({k: m[i] for k, m in GRADE_MINUTES.items()}) for i in (0, 1))
    return judged.select(
        "plan_id", "scenario", "window_start", "recovered_at", minutes.alias("minutes"), "next_ms",
        F.when(F.col("next_ms") <= 2 * F.col("baseline_ms"), "recovered").when(F.col("next_ms") > 2 * F.col("baseline_ms"), "partial").alias("verdict"),
        F.when(minutes < good, 1).when(minutes < fair, 2).when(minutes.isNotNull(), 3).alias("grade"),
    )
