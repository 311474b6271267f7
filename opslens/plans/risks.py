"""Review of drill plans before they run: how far they reach, and whom they get in the way of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.plans.documents import as_list, as_text, at, is_list, parse_plans, vtype, with_window_bounds

SAFE_TYPES, PRODUCTION = ("test", "staging", "preprod"), "prod"
#: Windows are compared within stretches of this length, so that a busy host is spread over many tasks.
STRETCH_US = 6 * 3600 * 1_000_000


def overlapping(spans: DataFrame, by: list[str], start: str = "window_start", end: str = "window_end") -> DataFrame:
    """The rows of ``spans`` whose time overlaps that of another row with the same ``by``.

    No pairs are formed: in order of their starts, a span overlaps an earlier one if any of those
    ends after it starts, and a later one if the next starts before it ends.  Two spans that
    overlap share a stretch of time, so each stretch is looked at alone.  ``spans`` are distinct
    and end after they start; a row is returned once for each stretch in which it overlaps.
    """
    stretch = lambda micros: F.floor(micros / F.lit(STRETCH_US))
    listed = spans.withColumn("_stretch", F.explode(F.sequence(stretch(F.unix_micros(start)), stretch(F.unix_micros(end) - 1))))
    ordered = Window.partitionBy(*by, "_stretch").orderBy(start, end)
    earlier_end = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(start).over(ordered)
    clash = F.coalesce(earlier_end > F.col(start), F.lit(False)) | F.coalesce(next_start < F.col(end), F.lit(False))
    return listed.withColumn("_clash", clash).where("_clash").drop("_clash", "_stretch")


def _hosts(v: Column) -> Column:
    """The distinct target hosts that are text."""
    targets = at(v, "$.targets")
    names = F.transform(as_list(targets), lambda t: as_text(at(t, "$.host")))
    return F.when(is_list(targets), F.array_distinct(F.array_compact(names)))


def plan_risk_review(plans: DataFrame) -> DataFrame:
    """One row per plan and risk.

    ``too_many_hosts``: more target hosts than the plan's own limit.  ``production`` and
    ``unknown_environment``: where it runs.  ``not_dry_run``: it would do harm.  ``host_clash``:
    another plan works on one of its hosts at the same time.
    """
    v = F.col("v")
    read = parse_plans(plans).where("parsed").select(
        "plan_id", _hosts(v).alias("hosts"), as_text(at(v, "$.environment.type")).alias("type"),
        as_text(at(v, "$.topology.cluster")).alias("cluster"), as_text(at(v, "$.environment.window")).alias("window"),
        F.when(vtype(at(v, "$.guards.max_nodes")).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$.guards.max_nodes", "bigint")).alias("limit"),
        F.when(vtype(at(v, "$.guards.dry_run")) == "BOOLEAN", F.try_variant_get(v, "$.guards.dry_run", "boolean")).alias("dry_run"),
    )
    kind = F.coalesce("type", F.lit(""))
    own = F.array_compact(F.array(
        F.when(F.size("hosts") > F.col("limit"), "too_many_hosts"),
        F.when(kind == PRODUCTION, "production"),
        F.when(~kind.isin(*SAFE_TYPES, PRODUCTION), "unknown_environment"),
        F.when(~F.coalesce("dry_run", F.lit(False)), "not_dry_run"),
    ))
    timed = with_window_bounds(read).where("cluster is not null and window_start < window_end")
    spans = timed.select("plan_id", "cluster", F.explode("hosts").alias("host"), "window_start", "window_end")
    clashing = overlapping(spans, ["cluster", "host"]).select("plan_id", F.lit("host_clash").alias("risk")).distinct()
    return read.select("plan_id", F.explode(own).alias("risk")).union(clashing)
