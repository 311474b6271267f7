"""Drill plan documents as a table: parse, validate and flatten JSON plans.

Plans arrive one JSON text per row.  They are parsed once into Spark's VARIANT
type; every check and every flattened view is a column expression over that
value (type tests through ``schema_of_variant``, lists through ``posexplode``),
so a table of millions of plans is checked in one distributed pass with no
Python UDF.  Unreadable documents are flagged, never fatal to the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.plans import lossless

# Top-level sections a plan must carry, in the order they are reported.
REQUIRED_TOP_LEVEL = [
    "version", "objective", "environment", "topology", "targets",
    "fault", "guards", "observability", "verification", "rollback",
]

# Known fault scenarios and the parameters each one requires.
SCENARIO_PARAMETERS: dict[str, list[str]] = {
    "cpu-saturation": ["workers"],
    "memory-pressure": ["duration_min"],
    "disk-fill": ["path", "min_free_gb"],
    "disk-throttle": ["duration_min"],
    "network-delay": ["interface", "latency_ms", "jitter_ms"],
    "network-loss": ["interface", "loss_pct"],
    "network-partition": ["duration_min", "direction"],
    "process-stop": [],
    "process-kill": ["signal", "restart_expectation"],
    "sql-lock-contention": ["database", "schema", "lock_object", "hold_sec"],
    "slow-query-burst": ["database", "concurrency", "duration_min"],
    "replication-lag": ["target_role", "mechanism", "duration_min"],
    "dead-tuple-bloat": ["database", "schema", "table", "update_rows", "txn_hold_sec"],
    "barrier-lock": ["database", "schema", "table", "backup_hold_sec"],
    "data-skew": ["database", "schema", "table", "seed_rows", "skew_pct"],
    "clock-skew": ["offset_sec", "time_sync_service"],
}

# Check lists flattened by plan_sections: section name, and where its list lies.
SECTIONS = [
    ("prechecks", "verification", "prechecks"),
    ("during_checks", "verification", "during_checks"),
    ("success", "verification", "success_conditions"),
    ("abort", "guards", "abort_conditions"),
    ("metrics", "observability", "metrics"),
    ("rollback_steps", "rollback", "steps"),
    ("rollback_success", "rollback", "success_conditions"),
]

ROLLBACK_MODES = ["automatic", "manual"]


# --- variant helpers ------------------------------------------------------------

def at(v: Column, path: str) -> Column:
    """The sub-value at a JSON path as VARIANT (NULL when missing)."""
    return F.try_variant_get(v, path, "variant")


def vtype(v: Column) -> Column:
    """Type name of a variant value: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(..), DOUBLE,
    BOOLEAN, VOID (JSON null); NULL when the value is missing."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_list(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def as_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_text(v: Column) -> Column:
    """The value as text when it is a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def truthy(v: Column) -> Column:
    """JSON truthiness: missing, null, false, 0, '', [] and {} are empty."""
    t = vtype(v)
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.size(as_list(v)) > 0)
        .when(t.startswith("OBJECT"), F.size(as_map(v)) > 0)
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(False)))
    )


def non_empty_list(v: Column) -> Column:
    return is_list(v) & F.coalesce(F.size(as_list(v)) > 0, F.lit(False))


def positive_integer(raw: Column) -> Column:
    """Whether a raw value is a whole number above 0 of any length, written without fraction or exponent."""
    return F.coalesce(lossless.number(raw).rlike(r"^\d*[1-9]\d*$"), F.lit(False))


# --- loading --------------------------------------------------------------------

def parse_plans(plans: DataFrame) -> DataFrame:
    """Plan rows with ``v`` (the parsed VARIANT) and ``parsed``: one JSON object, nothing after it.

    The parser stops after the first value, so it is given a list, which what follows the
    object would break or lengthen.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), "doc", F.lit("]")))
    alone = F.coalesce(F.size(as_list(F.col("v"))) == 1, F.lit(False))
    v = F.when(alone, F.try_variant_get("v", "$[0]", "variant"))
    return plans.withColumn("v", listed).withColumn("v", v).withColumn("parsed", F.coalesce(is_object(F.col("v")), F.lit(False))).withColumn(
        "v", F.when(F.col("parsed"), F.col("v"))
    )


def read_plans(plans: DataFrame) -> DataFrame:
    """One row per plan: readable or not, its version and scenario texts."""
    p = parse_plans(plans)
    v = F.col("v")
    return p.select(
        "plan_id", "path", "parsed",
        as_text(at(v, "$.version")).alias("version"),
        as_text(at(v, "$.fault.scenario")).alias("scenario"),
    )


def load_plan_files(spark, path: str) -> DataFrame:
    """Read plan documents from JSON files, one document per file, as (plan_id, path, doc)."""
    raw = spark.read.option("wholetext", "true").text(path).select(
        F.input_file_name().alias("path"), F.col("value").alias("doc")
    )
    return raw.select(F.xxhash64("path").alias("plan_id"), "path", "doc")


# --- validation -----------------------------------------------------------------

def _required_map() -> Column:
    pairs = []
    for name, params in SCENARIO_PARAMETERS.items():
        pairs += [F.lit(name), F.array(*[F.lit(p) for p in params]).cast("array<string>")]
    return F.create_map(*pairs)


def _list_rule(v: Column, path: str, label: str) -> Column:
    return F.when(~non_empty_list(at(v, path)), F.lit(f"{label} must be a non-empty list"))


def _section(v: Column, name: str, checks: list[Column]) -> list[Column]:
    """Checks of one section, or the single 'must be an object' error."""
    sec = at(v, f"$.{name}")
    return [F.when(~is_object(sec), F.array(F.lit(f"{name} must be an object"))).otherwise(
        F.array(*checks) if checks else F.array().cast("array<string>")
    )]


def _error_list(v: Column, duration: Column, max_nodes: Column) -> Column:
    """Errors of a parsed plan; the two numbers are raw values."""
    scenarios = sorted(SCENARIO_PARAMETERS)
    scenario = as_text(at(v, "$.fault.scenario"))
    known = F.coalesce(scenario.isin(scenarios), F.lit(False))
    params = at(v, "$.fault.parameters")
    missing = F.array_sort(F.array_except(F.element_at(_required_map(), scenario), F.map_keys(as_map(params))))
    targets = at(v, "$.targets")

    def target_errors(t: Column, i: Column) -> Column:
        per_key = [
            F.when(~truthy(at(t, f"$.{k}")), F.format_string(f"targets[%d].{k} is required", i))
            for k in ("host", "role", "scope")
        ]
        return F.when(~is_object(t), F.array(F.format_string("targets[%d] must be an object", i))).otherwise(
            F.array(*per_key)
        )

    target_part = F.when(
        ~non_empty_list(targets), F.array(F.lit("targets must be a non-empty list"))
    ).otherwise(F.flatten(F.transform(as_list(targets), target_errors)))

    env = [F.when(~truthy(at(v, f"$.environment.{k}")), F.lit(f"environment.{k} is required")) for k in ("name", "type")]
    topo = [
        F.when(~truthy(at(v, "$.topology.cluster")), F.lit("topology.cluster is required")),
        _list_rule(v, "$.topology.roles", "topology.roles"),
    ]
    fault = [
        F.when(~known, F.lit("fault.scenario must be one of: " + ", ".join(scenarios))),
        F.when(~truthy(at(v, "$.fault.mechanism")), F.lit("fault.mechanism is required")),
        F.when(~positive_integer(duration), F.lit("fault.duration_min must be a positive integer")),
        F.when(~is_object(params), F.lit("fault.parameters must be an object")).when(
            known & (F.size(missing) > 0),
            F.concat(F.lit("fault.parameters missing for "), scenario, F.lit(": "), F.array_join(missing, ", ")),
        ),
    ]
    guards = [
        F.when(~F.coalesce(vtype(at(v, "$.guards.dry_run")) == "BOOLEAN", F.lit(False)), F.lit("guards.dry_run must be a boolean")),
        F.when(~positive_integer(max_nodes), F.lit("guards.max_nodes must be a positive integer")),
        _list_rule(v, "$.guards.abort_conditions", "guards.abort_conditions"),
    ]
    obs = [_list_rule(v, "$.observability.metrics", "observability.metrics")]
    ver = [_list_rule(v, f"$.verification.{k}", f"verification.{k}") for k in ("prechecks", "during_checks", "success_conditions")]
    rb = [
        F.when(~F.coalesce(as_text(at(v, "$.rollback.mode")).isin(ROLLBACK_MODES), F.lit(False)),
               F.lit("rollback.mode must be automatic or manual")),
        _list_rule(v, "$.rollback.steps", "rollback.steps"),
        _list_rule(v, "$.rollback.success_conditions", "rollback.success_conditions"),
    ]
    parts = (
        _section(v, "environment", env) + _section(v, "topology", topo) + [target_part]
        + _section(v, "fault", fault) + _section(v, "guards", guards) + _section(v, "observability", obs)
        + _section(v, "verification", ver) + _section(v, "rollback", rb)
    )
    rules = F.array_compact(F.flatten(F.array(*parts)))
    absent = F.array_compact(F.array(*[
        F.when(at(v, f"$.{k}").isNull(), F.lit(f"missing top-level field: {k}")) for k in REQUIRED_TOP_LEVEL
    ]))
    return F.when(F.size(absent) > 0, absent).otherwise(rules)


def validate_plans(plans: DataFrame) -> DataFrame:
    """One row per (plan, error) in rule order; valid plans give no rows."""
    p = parse_plans(plans).withColumn("raw", F.when(F.col("parsed"), lossless.raw(F.col("doc"))))
    p = p.withColumns({"duration": lossless.field(F.col("raw"), "fault", "duration_min"), "max_nodes": lossless.field(F.col("raw"), "guards", "max_nodes")})
    rules = _error_list(F.col("v"), F.col("duration"), F.col("max_nodes"))
    errors = F.when(~F.col("parsed"), F.array(F.lit("invalid json"))).otherwise(rules)
    return p.select("plan_id", F.posexplode(errors).alias("pos", "error")).select(
        "plan_id", (F.col("pos") + 1).cast("int").alias("position"), "error"
    )


def plan_missing_parameters(plans: DataFrame) -> DataFrame:
    """Per plan with a known scenario and a parameter object: required parameters it lacks."""
    p = parse_plans(plans).filter("parsed")
    v = F.col("v")
    scenario = as_text(at(v, "$.fault.scenario"))
    params = at(v, "$.fault.parameters")
    keep = F.coalesce(scenario.isin(sorted(SCENARIO_PARAMETERS)), F.lit(False)) & is_object(params)
    missing = F.array_sort(F.array_except(F.element_at(_required_map(), scenario), F.map_keys(as_map(params))))
    return p.filter(keep).select("plan_id", scenario.alias("scenario"), F.array_join(missing, ", ").alias("missing"))


# --- flattening -----------------------------------------------------------------

def plan_targets(plans: DataFrame) -> DataFrame:
    """One row per object in a plan's target list, with a 'host (role, scope)' label."""
    p = parse_plans(plans).filter("parsed")
    targets = at(F.col("v"), "$.targets")
    rows = p.filter(is_list(targets)).select("plan_id", F.posexplode(as_list(targets)).alias("position", "t"))
    t = F.col("t")
    host, role, scope = (as_text(at(t, f"$.{k}")) for k in ("host", "role", "scope"))
    label = F.concat(
        F.coalesce(host, F.lit("")), F.lit(" ("), F.coalesce(role, F.lit("")), F.lit(", "),
        F.coalesce(scope, F.lit("")), F.lit(")"),
    )
    return rows.filter(is_object(t)).select(
        "plan_id", F.col("position").cast("int").alias("position"),
        host.alias("host"), role.alias("role"), scope.alias("scope"), label.alias("label"),
    )


def _raw_plans(plans: DataFrame, *sections: str) -> DataFrame:
    """Readable plans with the raw values of these sections (see ``lossless``)."""
    doc = parse_plans(plans).filter("parsed").select("plan_id", lossless.raw(F.col("doc")).alias("doc"))
    return doc.select("plan_id", *[lossless.field(F.col("doc"), name).alias(name) for name in sections])


def plan_parameters(plans: DataFrame) -> DataFrame:
    """One row per key of a plan's scenario parameter object, value as compact JSON text with numbers as written."""
    fault = _raw_plans(plans, "fault")
    rows = fault.select(
        "plan_id", lossless.text(lossless.field(F.col("fault"), "scenario")).alias("scenario"),
        F.inline(lossless.members(lossless.field(F.col("fault"), "parameters"))),
    )
    value = F.col("value")
    return rows.select("plan_id", "scenario", "key", lossless.compact(value).alias("value"), lossless.kind(value).alias("value_type"))


def plan_sections(plans: DataFrame) -> DataFrame:
    """One row per item of each ordered check list of each plan; items other than text as compact JSON."""
    read = _raw_plans(plans, *dict.fromkeys(section for _, section, _ in SECTIONS))
    lists = F.array(*[
        F.struct(F.lit(name).alias("section"), lossless.elements(lossless.field(F.col(section), key)).alias("items"))
        for name, section, key in SECTIONS
    ])
    items = read.select("plan_id", F.inline(lists)).select("plan_id", "section", F.posexplode("items").alias("pos", "raw"))
    item = F.coalesce(lossless.text(F.col("raw")), lossless.compact(F.col("raw")))
    return items.select("plan_id", "section", (F.col("pos") + 1).cast("int").alias("position"), item.alias("item"))


_OFFSET_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _instant(text: Column) -> Column:
    """The instant of an ISO time with a UTC offset, else NULL; seconds and offset minutes may be left out."""
    full = F.regexp_replace(text, r"(T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    full = F.regexp_replace(F.regexp_replace(full, r"([+-]\d{2})$", "$1:00"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(_OFFSET_TIME), F.try_to_timestamp(full))


def with_window_bounds(df: DataFrame, window: str = "window") -> DataFrame:
    """Add window_start and window_end: the instants of a 'START/END' text of ISO times with
    UTC offsets, both NULL when the text does not split into two valid times."""
    # One function for both times keeps the generated code of everything that reads windows small.
    times = F.transform(F.split(F.col(window), "/"), lambda text: _instant(F.trim(text)))
    staged = df.withColumn("_times", times)
    valid = (F.size("_times") == 2) & F.forall("_times", lambda t: t.isNotNull())
    bounds = [F.when(valid, F.get("_times", F.lit(i))).alias(name) for i, name in enumerate(("window_start", "window_end"))]
    # Filters on plain columns would move below them and read each document again for every mention of a time.
    return staged.select("*", F.inline(F.array(F.struct(*bounds)))).drop("_times")


def plan_windows(plans: DataFrame) -> DataFrame:
    """Drill window of each plan as start and end instants and whole minutes."""
    p = parse_plans(plans).filter("parsed")
    texts = p.select("plan_id", as_text(at(F.col("v"), "$.environment.window")).alias("window"))
    bounded = with_window_bounds(texts)
    minutes = F.floor((F.unix_micros("window_end") - F.unix_micros("window_start")) / 60_000_000).cast("bigint")
    return bounded.select("plan_id", "window", "window_start", "window_end", minutes.alias("minutes"))


# Threshold rule: metric words, comparison, number, optional unit of letters or %.
RULE_PATTERN = r"^\s*([^\s<>=]+(?:\s+[^\s<>=]+)*?)\s*(>=|<=|>|<|=)\s*([-+]?\d+(?:\.\d+)?)\s*(\p{L}+|%)?\s*$"


def parse_abort_rules(plans: DataFrame) -> DataFrame:
    """Each abort condition text as (metric, op, threshold, unit), or an event rule."""
    p = parse_plans(plans).filter("parsed")
    conds = at(F.col("v"), "$.guards.abort_conditions")
    items = p.filter(is_list(conds)).select("plan_id", F.posexplode(as_list(conds)).alias("pos", "c"))
    items = items.filter(is_string(F.col("c"))).withColumn("rule", as_text(F.col("c")))
    return rules_of(items.select("plan_id", (F.col("pos") + 1).cast("int").alias("position"), "rule"))


def rules_of(items: DataFrame) -> DataFrame:
    """Parse a ``rule`` text column into kind, metric, op, threshold and unit."""
    rule = F.col("rule")
    hit = F.coalesce(rule.rlike(RULE_PATTERN), F.lit(False))

    def g(i: int) -> Column:
        return F.when(hit, F.regexp_extract(rule, RULE_PATTERN, i))

    unit = g(4)
    return items.select(
        "*",
        F.when(hit, "threshold").otherwise("event").alias("kind"),
        F.trim(F.regexp_replace(F.lower(g(1)), r"\s+", " ")).alias("metric"),
        g(2).alias("op"),
        g(3).cast("double").alias("threshold"),
        F.when(unit != "", unit).alias("unit"),
    )
