"""Plan documents: written cases with their errors and values, and whole tables against plain loops."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from opslens.plans import documents as docs
from opslens.plans import runbooks

def _load(doc):
    try:
        plan = json.loads(doc)
    except ValueError:
        return None
    return plan if isinstance(plan, dict) else None


# A made-up plan that keeps all rules; the cases below each change a few of its values.
VALID = {
    "version": "1.0", "objective": "Hold a lock", "environment": {"name": "lab", "type": "test"},
    "topology": {"cluster": "c1", "roles": ["primary"]}, "targets": [{"host": "h1", "role": "primary", "scope": "instance"}],
    "fault": {"scenario": "cpu-saturation", "mechanism": "stress", "duration_min": 5, "parameters": {"workers": 4}},
    "guards": {"dry_run": True, "max_nodes": 1, "abort_conditions": ["replication lag > 60s"]},
    "observability": {"metrics": ["cpu"]},
    "verification": {"prechecks": ["healthy"], "during_checks": ["cpu"], "success_conditions": ["cpu > 90%"]},
    "rollback": {"mode": "manual", "steps": ["stop"], "success_conditions": ["cpu < 20%"]},
}
SCENARIOS = (
    "fault.scenario must be one of: barrier-lock, clock-skew, cpu-saturation, data-skew, dead-tuple-bloat, disk-fill, disk-throttle, "
    "memory-pressure, network-delay, network-loss, network-partition, process-kill, process-stop, replication-lag, slow-query-burst, "
    "sql-lock-contention"
)
# Values to set (by path; ... removes one) and the errors that must follow, in order.
CASES = [
    ({}, []),
    ({"rollback": ..., "version": ...}, ["missing top-level field: version", "missing top-level field: rollback"]),
    ({"guards": ..., "environment.name": ""}, ["missing top-level field: guards"]),
    ({"environment.name": "", "environment.type": None}, ["environment.name is required", "environment.type is required"]),
    ({"environment": [], "topology.cluster": 0, "topology.roles": {}},
     ["environment must be an object", "topology.cluster is required", "topology.roles must be a non-empty list"]),
    ({"targets": []}, ["targets must be a non-empty list"]),
    ({"targets": [{"host": "h", "role": "r", "scope": "s"}, {"host": False, "role": "r"}, 7]},
     ["targets[1].host is required", "targets[1].scope is required", "targets[2] must be an object"]),
    ({"fault.scenario": "earthquake", "fault.mechanism": {}}, [SCENARIOS, "fault.mechanism is required"]),
    ({"fault.scenario": "disk-fill", "fault.parameters": {"workers": 1}}, ["fault.parameters missing for disk-fill: min_free_gb, path"]),
    ({"fault.scenario": "process-stop", "fault.parameters": []}, ["fault.parameters must be an object"]),
    ({"fault.duration_min": True, "guards.max_nodes": 0}, ["fault.duration_min must be a positive integer", "guards.max_nodes must be a positive integer"]),
    ({"fault.duration_min": 5.0, "guards.max_nodes": "3"}, ["fault.duration_min must be a positive integer", "guards.max_nodes must be a positive integer"]),
    ({"fault.duration_min": 10**19, "guards.max_nodes": 10**40}, []),
    ({"fault.duration_min": -5}, ["fault.duration_min must be a positive integer"]),
    ({"guards.dry_run": "true", "guards.abort_conditions": "lag"}, ["guards.dry_run must be a boolean", "guards.abort_conditions must be a non-empty list"]),
    ({"observability": 3, "verification.during_checks": []}, ["observability must be an object", "verification.during_checks must be a non-empty list"]),
    ({"rollback.mode": "Manual", "rollback.steps": ...}, ["rollback.mode must be automatic or manual", "rollback.steps must be a non-empty list"]),
]


def changed(values: dict) -> str:
    plan = copy.deepcopy(VALID)
    for path, value in values.items():
        *above, last = path.split(".")
        place = plan
        for name in above:
            place = place[name]
        if value is ...:
            del place[last]
        else:
            place[last] = value
    return json.dumps(plan)


def plan_rows(spark, texts):
    return spark.createDataFrame([(i, f"{i}.json", text) for i, text in enumerate(texts)], "plan_id long, path string, doc string")


def test_errors_of_written_plans(spark):
    texts = [changed(values) for values, _ in CASES] + ["{", "[1]", None, changed({}) + " more"]
    want = [errors for _, errors in CASES] + [["invalid json"]] * 4
    got = [[] for _ in want]
    for r in docs.validate_plans(plan_rows(spark, texts)).orderBy("plan_id", "position").collect():
        got[r.plan_id].append(r.error)
        assert r.position == len(got[r.plan_id])
    assert got == want


# A made-up document whose values a reader could change: digits, key order, escapes, white space.
WRITTEN = r"""
 { "fault": {"scenario": "s", "parameters": { "z": 1.50, "a": 1e3, "big": 12345678901234567890123, "l": [15.0, {"b": 1, "a": 2.50}, "x, 5 null"],
   "n": null, "t": true, "s": "say \"5\", \\ null 1.0", "e": {}, "neg": -0.10 } },
   "verification": {"prechecks": ["plain 1.0", 1.0, {"b":1, "a" : 2.50}, null, false, ["[ {\"k\": 1.0} ]"]]} }"""


def test_parameters_and_items_stay_as_written(spark):
    table = plan_rows(spark, [WRITTEN, "{}", '{"fault": 3, "verification": {"prechecks": "x"}}'])
    assert [tuple(r)[1:] for r in docs.plan_parameters(table).collect()] == [
        ("s", "z", "1.50", "decimal"), ("s", "a", "1e3", "decimal"), ("s", "big", "12345678901234567890123", "integer"),
        ("s", "l", '[15.0,{"b":1,"a":2.50},"x, 5 null"]', "array"), ("s", "n", "null", "null"), ("s", "t", "true", "boolean"),
        ("s", "s", r'"say \"5\", \\ null 1.0"', "string"), ("s", "e", "{}", "object"), ("s", "neg", "-0.10", "decimal"),
    ]
    assert [tuple(r) for r in docs.plan_sections(table).collect()] == [
        (0, "prechecks", i + 1, item)
        for i, item in enumerate(["plain 1.0", "1.0", '{"b":1,"a":2.50}', "null", "false", r'["[ {\"k\": 1.0} ]"]'])
    ]


def test_runbook_of_a_written_plan(spark):
    full = changed({
        "fault.parameters": {"workers": 4, "ratio": 1.5, "deep": {"b": [1, None]}, "on": True}, "fault.duration_min": 10**20, "rollback.steps": [],
        "verification.during_checks": [None, False, 7, "a \"b\""],
    })
    without = [changed({"fault.parameters": ...}), changed({"objective": ...}), changed({"targets": [{"host": "h"}]}), changed({"observability.metrics": "cpu"}),
               changed({"fault.parameters": None}), changed({"rollback": ...}), "no json", changed({"version": ..., "guards.max_nodes": "x"})]
    got = [r.runbook for r in runbooks.render_runbooks(plan_rows(spark, [full, *without])).orderBy("plan_id").collect()]
    assert got[0] == """# Fault Injection Runbook

## Summary
- Objective: Hold a lock
- Environment: lab (test)
- Cluster: c1
- Scenario: cpu-saturation
- Mechanism: stress
- Duration: 100000000000000000000 minutes

## Targets
- h1 (primary, instance)

## Parameters
- workers: 4
- ratio: 1.5
- deep: {"b":[1,null]}
- on: True

## Prechecks
- healthy

## Observability
- cpu

## Abort Conditions
- replication lag > 60s

## During Drill
- None
- False
- 7
- a "b"

## Rollback


## Success Conditions
- cpu > 90%

## Rollback Success Conditions
- cpu < 20%"""
    assert "## Parameters\n\n\n## Prechecks" in got[1]
    assert got[2:8] == [None] * 6
    assert got[8] is not None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plan_table(request, spark, data_root):
    return spark.read.parquet(f"{data_root}/{request.param}/fault_plans.parquet")


def test_read_plans_flags(plan_table):
    want = {}
    for r in plan_table.collect():
        plan = _load(r.doc)
        ver = plan.get("version") if plan else None
        sc = (plan.get("fault") or {}).get("scenario") if plan and isinstance(plan.get("fault"), dict) else None
        want[r.plan_id] = (plan is not None, ver if isinstance(ver, str) else None, sc if isinstance(sc, str) else None)
    got = {r.plan_id: (r.parsed, r.version, r.scenario) for r in docs.read_plans(plan_table).collect()}
    assert got == want


def test_targets_and_sections(plan_table):
    targets, sections = [], []
    names = {"prechecks": ("verification", "prechecks"), "during_checks": ("verification", "during_checks"),
             "success": ("verification", "success_conditions"), "abort": ("guards", "abort_conditions"),
             "metrics": ("observability", "metrics"), "rollback_steps": ("rollback", "steps"),
             "rollback_success": ("rollback", "success_conditions")}
    for r in plan_table.collect():
        plan = _load(r.doc)
        if plan is None:
            continue
        ts = plan.get("targets")
        if isinstance(ts, list):
            for i, t in enumerate(ts):
                if isinstance(t, dict):
                    h, ro, sc = (t.get(k) if isinstance(t.get(k), str) else None for k in ("host", "role", "scope"))
                    targets.append((r.plan_id, i, h, ro, sc, f"{h or ''} ({ro or ''}, {sc or ''})"))
        for name, (a, b) in names.items():
            sec = plan.get(a)
            items = sec.get(b) if isinstance(sec, dict) else None
            if isinstance(items, list):
                for i, it in enumerate(items, start=1):
                    sections.append((r.plan_id, name, i, it if isinstance(it, str) else json.dumps(it, separators=(",", ":"))))
    assert sorted(tuple(x) for x in docs.plan_targets(plan_table).collect()) == sorted(targets)
    assert sorted(tuple(x) for x in docs.plan_sections(plan_table).collect()) == sorted(sections)


def test_missing_parameters_of_written_plans(spark):
    texts = [changed({}), changed({"fault.scenario": "clock-skew"}), changed({"fault.scenario": "x"}), changed({"fault.parameters": 1}), "{}", "{"]
    got = [tuple(r) for r in docs.plan_missing_parameters(plan_rows(spark, texts)).collect()]
    assert got == [(0, "cpu-saturation", ""), (1, "clock-skew", "offset_sec, time_sync_service")]


def test_windows_and_parameters(plan_table):
    for r in docs.plan_windows(plan_table).collect():
        if r.window_start is not None:
            a, b = r.window.split("/")
            start, end = dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)
            assert r.window_start.replace(tzinfo=dt.timezone.utc) == start
            assert r.minutes == (end - start) // dt.timedelta(minutes=1)
    kinds = {str: "string", bool: "boolean", int: "integer", float: "decimal", list: "array", dict: "object",
             type(None): "null"}
    docs_by_id = {r.plan_id: _load(r.doc) for r in plan_table.collect()}
    for r in docs.plan_parameters(plan_table).collect():
        value = docs_by_id[r.plan_id]["fault"]["parameters"][r.key]
        assert r.value_type == kinds[type(value)]
        assert json.loads(r.value) == value


def test_made_up_documents(spark):
    # Made-up plan texts for the test: trailing text, a bare list, a boolean duration.
    rows = [(1, "a", '{"version": "1"} trailing'), (2, "b", "[1, 2]"), (3, "c", '  {"version": 1}  \n')]
    got = {r.plan_id: (r.parsed, r.version) for r in docs.read_plans(spark.createDataFrame(rows, "plan_id long, path string, doc string")).collect()}
    assert got == {1: (False, None), 2: (False, None), 3: (True, None)}
    rules = spark.createDataFrame([("Replication  LAG >= 30 sec",), ("failover starts",), ("disk usage > 85%",)], "rule string")
    parsed = {r.rule: (r.kind, r.metric, r.op, r.threshold, r.unit) for r in docs.rules_of(rules).collect()}
    assert parsed["Replication  LAG >= 30 sec"] == ("threshold", "replication lag", ">=", 30.0, "sec")
    assert parsed["failover starts"][0] == "event"
    units = spark.createDataFrame([("延迟 >= 2 秒",), ("lag > 3 µs",)], "rule string")
    assert [tuple(r)[1:] for r in docs.rules_of(units).collect()] == [("threshold", "延迟", ">=", 2.0, "秒"), ("threshold", "lag", ">", 3.0, "µs")]
    assert parsed["disk usage > 85%"] == ("threshold", "disk usage", ">", 85.0, "%")


def test_lag_breaches_follow_rules(spark):
    from opslens.operators import drills

    # Made-up plan and lag samples for the test.
    plan = json.dumps({"environment": {"window": "2026-03-03T10:00:00+08:00/2026-03-03T10:03:00+08:00"},
                       "guards": {"abort_conditions": ["Replication lag >= 30 sec", "replication lag > 5", "disk free < 1G"]}})
    plans = spark.createDataFrame([(1, "p", plan)], "plan_id long, path string, doc string")
    t = dt.datetime(2026, 3, 3, 2, 0, tzinfo=dt.timezone.utc)
    lag = spark.createDataFrame(
        [(t, "s1", "streaming", 31.0), (t + dt.timedelta(seconds=70), "s1", "streaming", 6.0),
         (t + dt.timedelta(seconds=130), "s1", "stopped", None), (t + dt.timedelta(minutes=3), "s1", "streaming", 99.0)],
        "sampled_at timestamp, node_name string, state string, replay_lag_s double",
    )
    got = sorted((r.rule, r.minute.minute, r.max_lag_s) for r in drills.lag_abort_breaches(plans, lag).collect())
    assert got == [("Replication lag >= 30 sec", 0, 31.0), ("replication lag > 5", 0, 31.0), ("replication lag > 5", 1, 6.0)]
