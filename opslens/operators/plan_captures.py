"""Execution plans that were captured while queries ran: when a query changed its plan, and what drills did to costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.operators.asof import asof_join
from opslens.operators.drills import max_in_windows
from opslens.operators.recoveries import next_join
from opslens.plans.documents import plan_windows
from opslens.session import materialize

#: Text before a step's cost; its second number is the cost of the step with all that it needs.
COST = "(cost="
_NUMBER = r"\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"
_TOTAL_COST = rf"\(cost={_NUMBER}\.\.({_NUMBER}) "
GROWTH, TOLERANCE = 1.5, 0.2
STRETCH_US = 6 * 3600 * 1_000_000


def read_captures(captures: DataFrame) -> DataFrame:
    """Each capture that holds a plan, once: ``capture_id``, ``query_name``, ``sampled_at``, its ``lines`` and ``cost``.

    The cost is that of the first line.  Captures without one, such as error messages, drop out.
    """
    lines = F.split("plan", r"\r?\n")
    cost = F.regexp_extract(F.get(lines, F.lit(0)), _TOTAL_COST, 1)
    cost = F.when(cost != "", cost.cast("double"))
    read = captures.select("capture_id", "query_name", "sampled_at", lines.alias("lines"), cost.alias("cost"))
    return read.dropDuplicates(["capture_id"]).where("cost is not null")


def steps(lines: Column) -> Column:
    """The steps of a plan without their costs; indentation, which tells what belongs to what, stays."""
    return F.transform(F.filter(lines, lambda x: x.contains(COST)), lambda x: F.rtrim(F.substring_index(x, COST, 1)))


def plan_changes(captures: DataFrame) -> DataFrame:
    """Every capture whose steps differ from those of the same query's capture before it, with both plans and costs.

    Few queries hold all captures, so each query's captures are compared within stretches of time.
    The last capture of a stretch is also sent to the query's next one.
    """
    read = read_captures(captures).select("capture_id", "query_name", "sampled_at", steps(F.col("lines")).alias("steps"), "cost")
    placed = read.withColumns({"stretch": F.floor(F.unix_micros("sampled_at") / F.lit(STRETCH_US)), "sent": F.lit(False)})
    lasts = placed.groupBy("query_name", "stretch").agg(F.max(F.struct("sampled_at", "capture_id", "steps", "cost")).alias("last"))
    following = F.lead("stretch").over(Window.partitionBy("query_name").orderBy("stretch"))
    sent = lasts.withColumn("stretch", following).where("stretch is not null").select("query_name", "stretch", "last.*", F.lit(True).alias("sent"))
    order = Window.partitionBy("query_name", "stretch").orderBy("sampled_at", "capture_id")
    both = placed.unionByName(sent).withColumn("old", F.lag(F.struct("steps", "cost")).over(order))
    changed = both.where(~F.col("sent") & (F.col("old.steps") != F.col("steps")))
    return changed.select(
        "capture_id", "query_name", "sampled_at", F.col("old.steps").alias("old_steps"), F.col("steps").alias("new_steps"),
        F.col("old.cost").alias("old_cost"), F.col("cost").alias("new_cost"),
        (F.col("cost") / F.when(F.col("old.cost") != 0, F.col("old.cost"))).alias("cost_ratio"),
    )


def drill_plan_costs(plans: DataFrame, captures: DataFrame) -> DataFrame:
    """Per drill and query captured in its window: cost before, at its peak and after, whether it grew and came back.

    ``grew`` means by over half, ``back_to_normal`` within a fifth of the cost before.  Costs that
    no capture tells are NULL, and so is what depends on them.  Drills that share a window are measured once.
    """
    # Both lookups below read their sides several times, so texts are read only once and their few numbers kept.
    costs = materialize(read_captures(captures).select("capture_id", "query_name", "sampled_at", "cost"))
    drills = materialize(plan_windows(plans).where("window_end > window_start").select("plan_id", "window_start", "window_end"))
    peaks = materialize(max_in_windows(costs, drills, "cost", ["query_name"]).withColumnRenamed("cost", "peak_cost"))
    at_once = costs.groupBy("query_name", "sampled_at").agg(
        F.max_by("cost", "capture_id").alias("baseline_cost"), F.min_by("cost", "capture_id").alias("after_cost")
    )
    before = peaks.withColumn("before", F.timestamp_micros(F.unix_micros("window_start") - 1))
    known = asof_join(before, at_once, "before", "sampled_at", ["baseline_cost"], by=["query_name"])
    known = next_join(known, at_once, "window_end", "sampled_at", ["after_cost"], by=["query_name"])
    baseline = F.col("baseline_cost")
    return drills.join(known, ["window_start", "window_end"]).select(
        "plan_id", "query_name", "baseline_cost", "peak_cost", "after_cost", (F.col("peak_cost") > GROWTH * baseline).alias("grew"),
        (F.abs(F.col("after_cost") - baseline) <= TOLERANCE * baseline).alias("back_to_normal"),
    )
