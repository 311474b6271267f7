"""Drill-level analytics: which samples fall in a plan's window, abort rules against
measured lag, recovery points, grades, incident labels and success rules.

Plan windows are joined to samples by time buckets: each window lists the buckets it
covers (a handful for a half-hour drill), samples carry their own bucket, and the
equi-join on bucket is followed by the exact range test.  No cartesian product of
plans and samples is ever planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.functions import minute_of
from opslens.operators.latency import DEFAULT_UNTIL, distinct_probes, small_copy
from opslens.plans.documents import parse_abort_rules, plan_windows
from opslens.session import materialize

LAG_UNITS = ["s", "sec", "seconds"]


def _bucket(ts: Column, bucket_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_us))


def attach_to_windows(
    samples: DataFrame, windows: DataFrame, ts: str = "sampled_at", bucket_minutes: int = 60
) -> DataFrame:
    """Samples paired with every window row whose [window_start, window_end) holds their time.

    ``windows`` carries window_start and window_end plus any key columns.  Each window
    is listed once per time bucket it touches; the equi-join on the bucket is followed
    by the exact range test.
    """
    bucket_us = bucket_minutes * 60_000_000
    valid = windows.filter(F.col("window_start").isNotNull() & (F.col("window_end") > F.col("window_start")))
    first = _bucket(F.col("window_start"), bucket_us)
    last = F.floor((F.unix_micros("window_end") - 1) / F.lit(bucket_us))
    listed = valid.withColumn("_bucket", F.explode(F.sequence(first, last)))
    tagged = samples.withColumn("_bucket", _bucket(F.col(ts), bucket_us))
    joined = tagged.join(listed, "_bucket")
    inside = (F.col(ts) >= F.col("window_start")) & (F.col(ts) < F.col("window_end"))
    return joined.filter(inside).drop("_bucket")


def max_in_windows(samples: DataFrame, windows: DataFrame, value: str, by: list[str], ts: str = "sampled_at") -> DataFrame:
    """The greatest ``value`` per distinct [window_start, window_end) and ``by`` keys, where it has samples.

    Time is cut into blocks of 1, 2, 4, 8, ... microseconds.  Samples are reduced to the maximum of
    each block, and every window is put together from at most two blocks of each size, so the work
    does not grow with the number of samples in a window.
    """
    window = ["window_start", "window_end"]
    start, end, size = F.unix_micros("window_start"), F.unix_micros("window_end"), F.col("_size")
    block = lambda micros: F.call_function("shiftright", micros, size)
    sizes = F.sequence(F.lit(0), F.floor(F.log2(end - start)).cast("int") + 1)
    cut = windows.where(F.col("window_end") > F.col("window_start")).select(*window).distinct().select(*window, F.explode(sizes).alias("_size"))
    cut = cut.withColumns({"_first": -block(-start), "_last": block(end)}).where("_first < _last")  # whole blocks: first to before last
    odd = lambda name: F.col(name).bitwiseAND(F.lit(1)) == 1  # an even one is half of a larger block
    ends = F.array(F.when(odd("_first"), F.col("_first")), F.when(odd("_last"), F.col("_last") - 1))
    blocks = cut.select(*window, "_size", F.explode(F.array_compact(ends)).alias("_block"))
    sized = samples.crossJoin(F.broadcast(blocks.select("_size").distinct()))
    highest = sized.groupBy(*by, "_size", block(F.unix_micros(ts)).alias("_block")).agg(F.max(value).alias(value))
    return highest.join(blocks, ["_size", "_block"]).groupBy(*window, *by).agg(F.max(value).alias(value))


def in_windows(samples: DataFrame, plans: DataFrame, ts: str = "sampled_at", bucket_minutes: int = 60) -> DataFrame:
    """Samples paired with every plan whose window [start, end) holds their time."""
    wins = plan_windows(plans).select("plan_id", "window_start", "window_end")
    return attach_to_windows(samples, wins, ts, bucket_minutes)


def probes_in_drill_window(probes: DataFrame, plans: DataFrame) -> DataFrame:
    """Each distinct probe attached to the plans whose drill window contains it."""
    rows = distinct_probes(probes).select("probe_id", "sampled_at", "query_name", "latency_ms")
    return in_windows(rows, plans).select("plan_id", "probe_id", "query_name", "latency_ms")


def lag_rules(plans: DataFrame) -> DataFrame:
    """Abort conditions of the form 'replication lag OP N [s|sec|seconds]' as (plan_id, rule, op, limit_s)."""
    rules = parse_abort_rules(plans)
    unit_ok = F.col("unit").isNull() | F.lower(F.col("unit")).isin(LAG_UNITS)
    keep = (
        (F.col("kind") == "threshold") & (F.col("metric") == "replication lag")
        & F.col("op").isin(">", ">=", "<", "<=") & unit_ok
    )
    return rules.filter(keep).select("plan_id", "rule", "op", F.col("threshold").alias("limit_s")).distinct()


def compare(value: Column, op: Column, limit: Column) -> Column:
    """value OP limit for a comparison given as text."""
    return (
        F.when(op == ">", value > limit).when(op == ">=", value >= limit)
        .when(op == "<", value < limit).when(op == "<=", value <= limit).when(op == "=", value == limit)
    )


def lag_abort_breaches(plans: DataFrame, lag: DataFrame) -> DataFrame:
    """Minutes inside each plan's window where the worst replay lag broke the plan's lag rule."""
    inside = in_windows(lag.select("sampled_at", "replay_lag_s"), plans)
    per_minute = inside.groupBy("plan_id", minute_of(F.col("sampled_at")).alias("minute")).agg(
        F.coalesce(F.max("replay_lag_s"), F.lit(0.0)).alias("max_lag_s")
    )
    joined = per_minute.join(lag_rules(plans), "plan_id")
    broke = F.coalesce(compare(F.col("max_lag_s"), F.col("op"), F.col("limit_s")), F.lit(False))
    return joined.filter(broke).select("plan_id", "rule", "minute", "max_lag_s")


# --- recovery, grades and labels ---------------------------------------------------

# Health limits: a table counts as cleaned up below this many dead rows, and this many
# waiting sessions mean the lock fault is still on.
DEAD_ROWS_LIMIT = 1000
WAITING_LIMIT = 3
HOLDER_APP = "drill_holder"

# Grade of a run by minutes to recovery, per drill type: (grade, from minute, to minute).
# Ranges are half-open, so a boundary minute falls to the lower grade.
GRADE_RUBRIC = {
    "bloat": [("excellent", 0, 10), ("pass", 10, 20), ("needs_improvement", 20, None)],
    "skew": [("excellent", 0, 10), ("pass", 10, 20), ("needs_improvement", 20, None)],
    "lock": [("excellent", 0, 5), ("pass", 5, 15), ("needs_improvement", 15, None)],
}


def health_snapshots(stats: DataFrame, sessions: DataFrame, locks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-snapshot health series.

    dead: total dead rows per table-health snapshot and whether it stopped growing
    (at most the previous snapshot's total); holders: drill holder sessions with an
    open transaction; waiting: distinct sessions waiting on a lock.
    """
    from opslens.operators.monitoring import waiting_count

    totals = stats.groupBy(F.col("sampled_at").alias("snap_at")).agg(F.sum("n_dead_tup").alias("dead_rows"))
    # One row per snapshot time: the ordering window runs over the snapshot list only.
    prev = F.lag("dead_rows").over(Window.orderBy("snap_at"))
    dead = totals.withColumn("dead_ok", F.coalesce(F.col("dead_rows") <= prev, F.lit(True)))
    open_holder = (F.col("application_name") == HOLDER_APP) & F.col("xact_start").isNotNull()
    holders = sessions.groupBy(F.col("sampled_at").alias("snap_at")).agg(F.count_if(open_holder).alias("holders"))
    waiting = waiting_count(locks).select(F.col("sampled_at").alias("snap_at"), "waiting_sessions")
    return dead, holders, waiting


def healthy(dead_ok: Column, holders: Column, waiting: Column) -> Column:
    """Recovered state: dead rows no longer growing, no open holder transaction, few waiters."""
    return dead_ok & (holders == 0) & (F.coalesce(waiting, F.lit(0)) < WAITING_LIMIT)


def probe_health(probes: DataFrame, stats: DataFrame, sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """Each distinct probe with the health state as of its time and the ``ok`` flag."""
    from opslens.operators.asof import asof_attach

    dead, holders, waiting = health_snapshots(stats, sessions, locks)
    rows = distinct_probes(probes).select("probe_id", "run_id", "sampled_at", "query_name", "latency_ms")
    rows = asof_attach(
        rows, [(dead, "snap_at", "dead_ok"), (holders, "snap_at", "holders"), (waiting, "snap_at", "waiting_sessions")],
        "sampled_at",
    )
    ok = F.coalesce(healthy(F.col("dead_ok"), F.col("holders"), F.col("waiting_sessions")), F.lit(False))
    return rows.withColumn("ok", ok)


def _first_after(rows: DataFrame, marks: DataFrame, mark: str, cond: Column, name: str, extra: list[str]) -> DataFrame:
    """Per run, the first row (by time, then probe id) after the run's mark that satisfies ``cond``."""
    key = F.struct("sampled_at", "probe_id")
    after = rows.join(marks, "run_id").filter(cond & (key > F.col(mark)))
    return after.groupBy("run_id").agg(F.min(F.struct("sampled_at", "probe_id", *extra)).alias(name))


def recovery_points(
    probes: DataFrame, stats: DataFrame, sessions: DataFrame, locks: DataFrame, baseline: DataFrame,
    slowdown: float = 2.0,
) -> DataFrame:
    """Per drill run: when it degraded, when it first recovered, and the verdict from the next probe.

    A run degrades at its first probe slower than ``slowdown`` times its query's
    baseline and recovers at the first healthy probe after that; the probe after the
    recovery point decides the verdict: latency at most twice its query's baseline is
    'recovered', else 'partial'.  Every step is a per-run minimum over the probes (no
    window over a run).
    """
    baseline = small_copy(baseline)
    base = baseline.select(F.col("query_name").alias("_bq"), F.col("baseline_ms").alias("_b"))
    rows = probe_health(probes, stats, sessions, locks)
    rows = rows.join(base, F.col("query_name") == F.col("_bq"), "left").drop("_bq")
    slow = F.coalesce(F.col("latency_ms") >= slowdown * F.col("_b"), F.lit(False))
    rows = rows.select("probe_id", "run_id", "sampled_at", "query_name", "latency_ms", "ok", slow.alias("_slow"))
    # The three per-run passes below depend on each other; the health-tagged probes
    # are written once to the shared folder instead of being re-derived by each pass.
    rows = materialize(rows)
    key = F.struct("sampled_at", "probe_id")
    first = rows.groupBy("run_id").agg(
        F.min("sampled_at").alias("run_start"), F.min(F.when(F.col("_slow"), key)).alias("d")
    )
    starts = first.select("run_id", "run_start")
    degraded = first.filter(F.col("d").isNotNull()).select("run_id", "d")
    recovered = _first_after(rows, degraded, "d", F.col("ok"), "r", [])
    following = _first_after(
        rows, recovered.select("run_id", F.col("r").alias("_r")), "_r", F.lit(True), "n", ["latency_ms", "query_name"]
    )
    out = starts.join(degraded, "run_id").join(recovered, "run_id", "left").join(following, "run_id", "left")
    out = out.join(
        baseline.select(F.col("query_name").alias("_q"), "baseline_ms"), F.col("n.query_name") == F.col("_q"), "left"
    )
    verdict = F.when(F.col("n").isNotNull(), F.when(
        F.coalesce(F.col("n.latency_ms") <= 2 * F.col("baseline_ms"), F.lit(False)), "recovered"
    ).otherwise("partial"))
    minutes = F.floor((F.unix_micros("r.sampled_at") - F.unix_micros("d.sampled_at")) / 60_000_000).cast("bigint")
    return out.select(
        "run_id",
        "run_start",
        F.col("d.sampled_at").alias("degraded_at"),
        F.col("r.sampled_at").alias("recovered_at"),
        F.col("r.probe_id").alias("recovered_probe_id"),
        F.col("n.probe_id").alias("next_probe_id"),
        F.col("n.latency_ms").alias("next_latency_ms"),
        "baseline_ms",
        verdict.alias("verdict"),
        minutes.alias("minutes_to_recover"),
    )


def incident_labels(
    probes: DataFrame,
    locks: DataFrame,
    stats: DataFrame,
    lines: DataFrame,
    limit_ms: int = 1000,
    gap_minutes: int = 5,
    dead_ratio_limit: float = 0.5,
    share_limit_pct: float = 50,
    until: dt.datetime = DEFAULT_UNTIL,
) -> DataFrame:
    """Label each degraded period (an incident span of one query) with its likely fault.

    Evidence is the state the period began in, which is that of the latest snapshot before
    it, and all snapshots inside it: the most waiting sessions and the highest dead-row ratio
    of any table.  Either counts only if it reaches its limit and exceeds nine tenths of the
    snapshots of the calm time before ``until``.  Unusual waits mean 'lock', an unusual dead
    ratio 'bloat', a hash bucket of the sku key above its limit 'skew'; otherwise 'unknown'.
    """
    from opslens.functions import dead_ratio
    from opslens.operators.asof import asof_attach
    from opslens.operators.latency import incident_spans
    from opslens.operators.monitoring import waiting_count
    from opslens.operators.skew import skew_verdict

    spans = materialize(incident_spans(probes, limit_ms, gap_minutes))
    waits = waiting_count(locks).select("sampled_at", "waiting_sessions")
    ratios = stats.groupBy("sampled_at").agg(F.max(dead_ratio(F.col("n_live_tup"), F.col("n_dead_tup"))).alias("dead_ratio"))
    key = ["query_name", "span_start"]
    windows = spans.select(*key, F.col("span_start").alias("window_start"), F.col("span_end").alias("window_end"))
    out = asof_attach(spans, [(waits, "sampled_at", "waiting_sessions"), (ratios, "sampled_at", "dead_ratio")], "span_start")
    limits = {"waiting_sessions": WAITING_LIMIT, "dead_ratio": dead_ratio_limit}
    unusual = {}
    for series, value in ((waits, "waiting_sessions"), (ratios, "dead_ratio")):
        inside = attach_to_windows(series, windows).groupBy(*key).agg(F.max(value).alias("_inside"))
        out = out.join(inside, key, "left").withColumn(value, F.greatest(value, "_inside")).drop("_inside")
        calm = series.filter(F.col("sampled_at") < F.lit(until)).agg(F.percentile_approx(value, 0.9).alias("calm")).scalar()
        unusual[value] = F.coalesce((F.col(value) >= limits[value]) & (F.col(value) > F.coalesce(calm, F.lit(0))), F.lit(False))
    share = skew_verdict(lines, "sku_id").select("max_share_pct").scalar()
    label = (
        F.when(unusual["waiting_sessions"], "lock")
        .when(unusual["dead_ratio"], "bloat")
        .when(F.coalesce(share > share_limit_pct, F.lit(False)), "skew")
        .otherwise("unknown")
    )
    return out.select(
        *key, "span_end", "probes", "max_ms",
        F.coalesce(F.col("waiting_sessions"), F.lit(0)).alias("waiting_max"),
        F.col("dead_ratio").alias("dead_ratio_max"),
        share.alias("max_bucket_share_pct"),
        label.alias("label"),
    )


def grade_rubric(spark) -> DataFrame:
    """The grading ranges as a small lookup table (drill_type, grade, from, to)."""
    rows = [(d, g, lo, hi) for d, ranges in GRADE_RUBRIC.items() for g, lo, hi in ranges]
    return spark.createDataFrame(rows, "drill_type string, grade string, from_min bigint, to_min bigint")


def run_grades(recovery: DataFrame, labels: DataFrame, default_type: str = "bloat") -> DataFrame:
    """Grade each run by minutes to recovery with the rubric of its likely drill type.

    The drill type is the label of the run's largest degraded period inside the run's
    time range (``default_type`` when no period carries a known label).  The rubric
    is a fixed six-row table, broadcast for the half-open range lookup.
    """
    runs = recovery.select(
        "run_id", "run_start", "degraded_at", "recovered_at", "minutes_to_recover", "verdict",
        F.col("run_start").alias("window_start"),
        F.coalesce(F.col("recovered_at"), F.col("degraded_at")).alias("window_end"),
    )
    known = labels.filter(F.col("label") != "unknown").select("span_start", "probes", "label")
    attached = attach_to_windows(known, runs.select("run_id", "window_start", "window_end"), ts="span_start")
    kind = attached.groupBy("run_id").agg(F.max_by("label", F.struct("probes", "span_start")).alias("drill_type"))
    typed = runs.drop("window_start", "window_end").join(kind, "run_id", "left").withColumn(
        "drill_type", F.coalesce(F.col("drill_type"), F.lit(default_type))
    )
    rubric = F.broadcast(grade_rubric(recovery.sparkSession))  # six rows
    m = F.col("minutes_to_recover")
    cond = (
        (typed["drill_type"] == rubric["drill_type"]) & (m >= rubric["from_min"])
        & (rubric["to_min"].isNull() | (m < rubric["to_min"]))
    )
    graded = typed.join(rubric, cond, "left")
    grade = F.when(F.col("recovered_at").isNull(), F.lit("not_recovered")).otherwise(F.col("grade"))
    return graded.select(
        "run_id", typed["drill_type"], "degraded_at", "recovered_at", "minutes_to_recover", "verdict",
        grade.alias("grade"),
    )


def tick_stats(probes: DataFrame, baseline: DataFrame, every_seconds: int = 30) -> DataFrame:
    """Per run and fixed tick (epoch-aligned interval): probes and the worst slowdown ratio.

    A tick is one observation of the drill, like a poll every ``every_seconds``.  Works
    on a batch frame and on a stream (a stream-static join with the baseline).
    """
    joined = probes.join(baseline.select("query_name", "baseline_ms"), "query_name", "left")
    ratio = F.when(F.col("baseline_ms") > 0, F.col("latency_ms") / F.col("baseline_ms"))
    agg = joined.groupBy("run_id", F.window("sampled_at", f"{every_seconds} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("probes"), F.max(ratio).alias("max_ratio")
    )
    return agg.select("run_id", F.col("w.start").alias("tick_start"), F.col("w.end").alias("tick_end"), "probes", "max_ratio")


def tick_health(ticks: DataFrame, stats: DataFrame, sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """``ticks`` with ``ok``: whether the cluster was healthy as of each tick's end."""
    from opslens.operators.asof import asof_join_each

    dead, holders, waiting = health_snapshots(stats, sessions, locks)
    series = [(dead, "snap_at", "dead_ok"), (holders, "snap_at", "holders"), (waiting, "snap_at", "waiting_sessions")]
    state = asof_join_each(ticks, series, "tick_end")
    ok = F.coalesce(healthy(F.col("dead_ok"), F.col("holders"), F.col("waiting_sessions")), F.lit(False))
    return state.select("run_id", "tick_start", "max_ratio", ok.alias("ok"))


def follow_runs(ticks: DataFrame, known: DataFrame | None = None, slowdown: float = 2.0) -> DataFrame:
    """How far every run has come: its first degraded tick, the first healthy one after it, and the next with its ratio.

    ``known`` is the result for earlier ticks; what it holds stays, so ticks may come in any number
    of parts as long as these follow each other in time.
    """
    steps = ["degraded_tick", "recovered_tick", "next"]
    tick, after = F.struct("tick_start", "max_ratio"), lambda step: F.col("tick_start") > F.col(step)
    if known is None:
        known = ticks.select("run_id", *[F.lit(None).cast("timestamp").alias(s) for s in steps[:2]], F.when(F.lit(False), tick).alias("next")).limit(0)
    conditions = [F.col("max_ratio") >= slowdown, F.col("ok") & after("degraded_tick"), after("recovered_tick")]
    for step, condition, found in zip(steps, conditions, (F.col("tick_start"), F.col("tick_start"), tick), strict=True):
        new = ticks.join(known.select("run_id", *steps), "run_id", "left").where(condition).groupBy("run_id").agg(F.min(found).alias("_new"))
        known = known.join(new, "run_id", "full").withColumn(step, F.coalesce(step, "_new")).drop("_new")
    return known


def recovery_verdicts(runs: DataFrame) -> DataFrame:
    """Verdict and minutes to recovery of followed runs: recovered if the next tick was at most twice as slow as usual."""
    verdict = F.when(F.col("next").isNotNull(), F.when(F.col("next.max_ratio") <= 2.0, "recovered").otherwise("partial"))
    minutes = F.floor((F.unix_micros("recovered_tick") - F.unix_micros("degraded_tick")) / 60_000_000).cast("bigint")
    return runs.select(
        "run_id", "degraded_tick", "recovered_tick", F.col("next.tick_start").alias("next_tick"),
        F.col("next.max_ratio").alias("next_max_ratio"), verdict.alias("verdict"), minutes.alias("minutes_to_recover"),
    )


def recovery_from_ticks(ticks: DataFrame, stats: DataFrame, sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """Per run: first degraded tick, first healthy tick after it, and the verdict of the next tick."""
    return recovery_verdicts(follow_runs(materialize(tick_health(ticks, stats, sessions, locks))))


# --- success rules -------------------------------------------------------------

# Metric names of plan conditions and the measurement each one reads.
CONDITION_METRICS = {
    "dead rows": "dead_rows", "dead tuples": "dead_rows", "dead row count": "dead_rows", "dead tuple count": "dead_rows",
    "p95 latency": "p95_ms", "latency p95": "p95_ms",
}
_WITHIN = r"^\s*([A-Za-z_][\w.\-]*(?:\s+[\w.\-]+)*?)\s+within\s+(\d+(?:\.\d+)?)\s*%\s*$"


def window_measurements(plans: DataFrame, stats: DataFrame, probes: DataFrame, settle: dt.timedelta) -> DataFrame:
    """Per plan: worst dead rows and p95 latency in its window, and in the time ``settle`` after it.

    Dead rows after the window are those of each table's last sample, or of the next snapshot if
    that comes later.  Drills that share a window are measured once, and their windows meet one
    row per moment instead of one per table.
    """
    from opslens.operators.monitoring import latest_per_key
    from opslens.operators.recoveries import next_join

    window = ["window_start", "window_end"]
    drills = plan_windows(plans).where("window_start is not null").select("plan_id", *window)
    settled = F.timestamp_micros(F.unix_micros("window_end") + F.lit(settle // dt.timedelta(microseconds=1)))
    drills = drills.withColumn("settled", settled)
    after = drills.select(F.col("window_end").alias("window_start"), F.col("settled").alias("window_end")).distinct()
    during = drills.select(*window).distinct()

    moments = stats.groupBy("sampled_at").agg(F.max("n_dead_tup").cast("double").alias("dead"))
    peaks = attach_to_windows(moments, during).groupBy(*window).agg(F.max("dead").alias("peak_dead_rows"))
    tables = stats.select("sampled_at", "node_name", "schemaname", "relname", "n_dead_tup")
    last = latest_per_key(attach_to_windows(tables, after), [*window, "node_name", "schemaname", "relname"])
    last = last.groupBy(*window).agg(F.max("n_dead_tup").cast("double").alias("end_dead_rows"))
    timed = distinct_probes(probes).select("sampled_at", "latency_ms")
    p95 = attach_to_windows(timed, during.union(after).distinct()).groupBy(*window).agg(F.percentile("latency_ms", 0.95).alias("p95_ms"))

    ended = last.join(p95.withColumnRenamed("p95_ms", "end_p95_ms"), window, "full")
    ended = ended.withColumnsRenamed({"window_end": "settled", "window_start": "window_end"})
    found = drills.join(peaks, window, "left").join(p95, window, "left").join(ended, ["window_end", "settled"], "left")
    return next_join(found, moments, "window_end", "sampled_at", ["dead"]).select(
        "plan_id", "peak_dead_rows", F.coalesce("end_dead_rows", "dead").alias("end_dead_rows"), "p95_ms", "end_p95_ms"
    )


def evaluate_success_rules(
    plans: DataFrame, stats: DataFrame, probes: DataFrame, calm_until=None, settle: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Each success and back-to-normal condition of each plan, measured and judged.

    Success conditions (verification.success_conditions) are judged on the peak of
    the drill window, back-to-normal conditions (rollback.success_conditions) on what
    follows it, when the fault is rolled back: the last samples within ``settle`` after its end.  A threshold written with a sign and '%' (``> +50%``) or
    ``within N%`` is relative to the baseline measured in the calm period before
    ``calm_until``.  Unknown metrics or missing measurements give passed NULL.
    """
    from opslens.operators.latency import DEFAULT_UNTIL
    from opslens.plans.documents import plan_sections, rules_of

    until = F.lit(calm_until or DEFAULT_UNTIL).cast("timestamp")
    items = plan_sections(plans).filter(F.col("section").isin("success", "rollback_success"))
    items = items.select(
        "plan_id", F.when(F.col("section") == "success", "success").otherwise("back_to_normal").alias("stage"),
        "position", F.col("item").alias("rule"),
    )
    parsed = rules_of(items)
    within = F.regexp_extract("rule", _WITHIN, 2)
    metric_text = F.when(F.col("kind_") == "threshold", F.col("metric")).otherwise(
        F.trim(F.regexp_replace(F.lower(F.regexp_extract("rule", _WITHIN, 1)), r"\s+", " "))
    )
    parsed = parsed.withColumnRenamed("kind", "kind_")
    metric_map = F.create_map(*[x for k, v in CONDITION_METRICS.items() for x in (F.lit(k), F.lit(v))])
    rules = parsed.select(
        "plan_id", F.col("stage").alias("kind"), "position", "rule",
        F.element_at(metric_map, metric_text).alias("metric"),
        F.when(F.col("kind_") == "threshold", F.col("op")).when(within != "", "within").alias("op"),
        F.when(F.col("kind_") == "threshold", F.col("threshold")).when(within != "", within.cast("double")).alias("threshold"),
        F.coalesce(
            (F.col("kind_") == "threshold") & (F.col("unit") == "%") & F.regexp_extract("rule", r"[<>=]\s*([-+])", 1).isin("+", "-"),
            within != "",
        ).alias("relative"),
    )
    calm_stats = stats.filter(F.col("sampled_at") < until).agg(F.max("n_dead_tup").cast("double")).scalar()
    calm_p95 = distinct_probes(probes).filter(F.col("sampled_at") < until).agg(F.percentile("latency_ms", 0.95)).scalar()
    joined = rules.join(window_measurements(plans, stats, probes, settle), "plan_id", "left")
    in_drill = F.col("kind") == "success"
    measured = (
        F.when(F.col("metric") == "dead_rows", F.when(in_drill, F.col("peak_dead_rows")).otherwise(F.col("end_dead_rows")))
        .when(F.col("metric") == "p95_ms", F.when(in_drill, F.col("p95_ms")).otherwise(F.col("end_p95_ms")))
    )
    baseline = F.when(F.col("metric") == "dead_rows", calm_stats).when(F.col("metric") == "p95_ms", calm_p95)
    limit = F.when(
        F.col("relative") & (F.col("op") != "within"), baseline * (1 + F.col("threshold") / 100.0)
    ).otherwise(F.col("threshold"))
    passed = F.when(
        F.col("op") == "within", F.abs(measured - baseline) <= F.abs(baseline) * F.col("threshold") / 100.0
    ).otherwise(compare(measured, F.col("op"), limit))
    return joined.select(
        "plan_id", "kind", "position", "rule", "metric", "op", "threshold", F.col("relative"),
        measured.alias("measured"), baseline.alias("baseline"), limit.alias("limit"),
        F.when(F.col("metric").isNotNull(), passed).alias("passed"),
    )
