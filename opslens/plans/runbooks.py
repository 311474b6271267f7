"""Drill plans as Markdown runbooks that people follow during the drill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.plans import lossless
from opslens.plans.documents import parse_plans

#: Titles and places of the lists below targets and parameters.
LISTS = [
    ("Prechecks", "verification", "prechecks"),
    ("Observability", "observability", "metrics"),
    ("Abort Conditions", "guards", "abort_conditions"),
    ("During Drill", "verification", "during_checks"),
    ("Rollback", "rollback", "steps"),
    ("Success Conditions", "verification", "success_conditions"),
    ("Rollback Success Conditions", "rollback", "success_conditions"),
]


def shown(value: Column) -> Column:
    """A raw value for reading: text without quotes, True, False and None, the rest as compact JSON."""
    word = F.when(value == "true", "True").when(value == "false", "False").when(value == lossless.NULL, "None")
    return F.coalesce(word, lossless.text(value), lossless.compact(value))


def _section(title: str, items: Column) -> Column:
    """A heading and its items; NULL if there is no list or an item is NULL."""
    lines = F.when(F.size(items) == 0, F.array(F.lit(""))).otherwise(F.transform(items, lambda item: F.concat(F.lit("- "), item)))
    return F.when(F.forall(items, lambda item: item.isNotNull()), F.concat(F.array(F.lit(""), F.lit(f"## {title}")), lines))


def render_runbooks(plans: DataFrame) -> DataFrame:
    """``plan_id``, ``path`` and ``runbook``; the runbook is NULL if the plan lacks something that it shows."""
    read = parse_plans(plans).select("plan_id", "path", F.when(F.col("parsed"), lossless.raw(F.col("doc"))).alias("doc"))
    doc = F.col("doc")
    sections = ["environment", "topology", "fault", "verification", "observability", "guards", "rollback"]
    read = read.select("plan_id", "path", "doc", *[lossless.field(doc, name).alias(name) for name in sections])
    of = lambda section, name: shown(lossless.field(F.col(section), name))
    summary = F.array(
        F.lit("# Fault Injection Runbook"), F.lit(""), F.lit("## Summary"),
        F.concat(F.lit("- Objective: "), shown(lossless.field(doc, "objective"))),
        F.concat(F.lit("- Environment: "), of("environment", "name"), F.lit(" ("), of("environment", "type"), F.lit(")")),
        F.concat(F.lit("- Cluster: "), of("topology", "cluster")),
        F.concat(F.lit("- Scenario: "), of("fault", "scenario")),
        F.concat(F.lit("- Mechanism: "), of("fault", "mechanism")),
        F.concat(F.lit("- Duration: "), of("fault", "duration_min"), F.lit(" minutes")),
    )
    target = lambda t: F.concat(
        shown(lossless.field(t, "host")), F.lit(" ("), shown(lossless.field(t, "role")), F.lit(", "), shown(lossless.field(t, "scope")), F.lit(")")
    )
    parameters = lossless.field(F.col("fault"), "parameters")
    named = F.transform(lossless.members(parameters), lambda e: F.concat(e["key"], F.lit(": "), shown(e["value"])))
    parts = [
        F.when(F.forall(summary, lambda line: line.isNotNull()), summary),
        _section("Targets", F.transform(lossless.elements(lossless.field(doc, "targets")), target)),
        _section("Parameters", F.when(parameters.isNull(), F.array().cast("array<string>")).otherwise(named)),
        *[_section(title, F.transform(lossless.elements(lossless.field(F.col(section), name)), shown)) for title, section, name in LISTS],
    ]
    return read.select("plan_id", "path", F.array_join(F.concat(*parts), "\n").alias("runbook"))
