"""Live abort signals, prechecks and plan reviews against plain loops, on samples made up here."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from opslens.operators import prechecks
from opslens.plans import risks
from opslens.session import run_dir
from opslens.sources.tables import SCHEMAS
from opslens.streaming import aborts

START = dt.datetime(2026, 3, 3, 10, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def plan(window: tuple[float, float] | None, conditions: list | None = None, **more) -> str:
    """A made-up plan document with a window in minutes after the start."""
    environment = {"type": more.pop("type", "test")}
    if window:
        environment["window"] = "/".join(at(m).isoformat() for m in window)
    return json.dumps({"environment": environment, "guards": {"abort_conditions": conditions, **more.pop("guards", {})}, **more})


def plan_table(spark, texts: dict[int, str]):
    return spark.createDataFrame([(i, f"{i}.json", text) for i, text in texts.items()], SCHEMAS["fault_plans"])


def session(node: str, minutes: float, state: str = "active", open_minutes: float | None = None, pid: int = 1):
    """A made-up session sample; the fields that no check reads are left out."""
    return at(minutes), node, pid, "u", "app", state, None, None if open_minutes is None else at(minutes - open_minutes), at(minutes), "select 1"


def first_breaches(plans: dict[int, tuple], sessions: list, lag: list, limit: int) -> dict:
    """Per plan and rule the earliest breach and its largest value, by looking at every sample for every rule."""
    share = {key: int(100 * n / limit + 0.5) for key, n in Counter((s[0], s[1]) for s in sessions).items()}
    found = {}
    for plan_id, (start, end, rules) in plans.items():
        for text, metric, broken in rules:
            values = [(t, v) for (t, _), v in share.items()] if metric == "connections" else [(t, v) for t, _, _, v in lag if v is not None]
            hits = [(t, v) for t, v in values if at(start) <= t < at(end) and broken(v)]
            if hits:
                first = min(t for t, _ in hits)
                found[plan_id, text] = (first, float(max(v for t, v in hits if t == first)))
    return found


def test_aborts_across_batches_restarts_and_new_plans(spark):
    r = random.Random(1)
    sessions = [session(r.choice("ab"), r.randrange(0, 40, 5), pid=i) for i in range(600)]
    sessions += sessions[:50]  # repeated rows are sessions too
    lag = [(at(r.randrange(40)), r.choice("ab"), "streaming", r.choice([None, 5.0, 30.0, 61.0, 90.0])) for _ in range(60)]
    texts = {
        1: plan((0, 20), ["Replication  lag >= 30 sec", "connection COUNT > 70%  max_connections", "disk free < 1G"]),
        2: plan((10, 30), ["failover starts"]),  # judged by the default rules
        3: plan((30, 10), None), 4: plan(None, ["replication lag > 1"]), 5: "not json",
        6: plan((5, 40), ["replication lag < 10"]),
    }
    added = {7: plan((0, 40), ["connection count > 99.5 % max_connections"])}
    usual_lag = ("replication lag > 60s", "lag", lambda v: v > 60)
    usual_connections = ("connection count > 80% max_connections", "connections", lambda v: v > 80)
    rules = {
        1: (0, 20, [("Replication  lag >= 30 sec", "lag", lambda v: v >= 30), ("connection COUNT > 70%  max_connections", "connections", lambda v: v > 70)]),
        2: (10, 30, [usual_lag, usual_connections]),
        6: (5, 40, [("replication lag < 10", "lag", lambda v: v < 10), usual_connections]),
        7: (0, 40, [("connection count > 99.5 % max_connections", "connections", lambda v: v > 99.5), usual_lag]),
    }
    base = run_dir(spark, "abort-test")
    folders = {"session_samples": sessions, "replica_lag": lag}
    for rows in folders.values():
        r.shuffle(rows)
    stream = lambda name: spark.readStream.schema(SCHEMAS[name]).parquet(f"{base}/{name}")
    for part, plans in enumerate((texts, texts, texts | added)):
        for name, rows in folders.items():
            spark.createDataFrame(rows[part::3], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        known = {i: rule for i, rule in rules.items() if i in plans}
        seen = [[x for p in range(part + 1) for x in rows[p::3]] for rows in (sessions, lag)]
        got = aborts.drill_aborts(spark, lambda p=plans: plan_table(spark, p), stream("session_samples"), stream("replica_lag"), f"{base}/out", 45)
        got = {(x["plan_id"], x["rule"]): (x["aborted_at"].replace(tzinfo=dt.timezone.utc), x["value"]) for x in got.collect()}
        assert got == first_breaches(known, *seen, 45)
    assert {i for i, _ in got} == {1, 2, 6, 7}


def test_precheck_takes_each_nodes_whole_last_snapshot(spark):
    sessions = [session("a", 0, pid=i) for i in range(9)]
    sessions += [session("a", 10, "idle in transaction", 5.5)] * 2 + [session("a", 10, "idle in transaction", 5)]
    sessions += [session("b", 4, "idle in transaction", None)] + [session("b", 12)] * 8 + [session("b", 12, "idle in transaction (aborted)", 60)]
    lag = [(at(1), "x", "streaming", 2.0), (at(1), "x", "streaming", None), (at(5), "y", "streaming", 61.0), (at(11), "y", "streaming", None)]
    plans = {1: (0, 5), 2: (4, 5), 3: (9.9, 30), 4: (10, 5), 5: (11, 12), 6: (12, 40), 7: (-5, 2), 8: (5000, 5001), 9: None}
    table = plan_table(spark, {i: plan(w) for i, w in plans.items()} | {10: "[]"})
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in ((sessions, "session_samples"), (lag, "replica_lag"))]
    want = set()
    for i, window in plans.items():
        if not window:
            continue
        start, latest = at(window[0]), defaultdict(dict)
        for kind, rows in (("s", sessions), ("l", lag)):
            for node in {x[1] for x in rows}:
                if times := [x[0] for x in rows if x[1] == node and x[0] <= start]:
                    latest[kind][node] = [x for x in rows if x[1] == node and x[0] == max(times)]
        pct = max((int(100 * len(rows) / 10 + 0.5) for rows in latest["s"].values()), default=0)
        worst = max((x[3] for rows in latest["l"].values() for x in rows if x[3] is not None), default=0)
        idle = sum(x[5] == "idle in transaction" and x[7] is not None and x[0] - x[7] > dt.timedelta(minutes=5) for rows in latest["s"].values() for x in rows)
        want.add((i, float(pct), float(worst), idle, "abort" if pct > 80 or worst > 60 else "warn" if idle else "pass"))
    got = {(x[0], *x[2:]) for x in prechecks.drill_precheck(table, *tables, max_connections=10).collect()}
    assert got == want
    assert {x[-1] for x in want} == {"abort", "warn", "pass"}


def test_plan_risks_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(2)
    details = {}
    for i in range(150):
        start = r.randrange(3000)
        hosts = [r.choice("pqrs") for _ in range(r.randrange(4))] + r.choice([[], [5], [None]])
        window = r.choice([None, (start, start), (start, start - 5), *[(start, start + r.choice([1, 30, 600]))] * 6])
        details[i] = (window, hosts, r.choice(["c1", "c2", "c3", 7]), r.choice(["prod", "test", "Test", None, "preprod"]), r.choice([1, 2, 2.0, "1"]), r.choice([True, False, "true", None]))
    texts = {
        i: plan(window, type=kind, targets=[{"host": h} for h in hosts] + ["odd"], topology={"cluster": cluster}, guards={"max_nodes": most, "dry_run": dry})
        for i, (window, hosts, cluster, kind, most, dry) in details.items()
    }
    want = set()
    names = {i: {h for h in d[1] if isinstance(h, str)} for i, d in details.items()}
    for i, (window, _, cluster, kind, most, dry) in details.items():
        want |= {(i, "too_many_hosts")} if type(most) is int and len(names[i]) > most else set()
        want |= {(i, "production")} if kind == "prod" else {(i, "unknown_environment")} if kind not in ("test", "preprod") else set()
        want |= {(i, "not_dry_run")} if dry is not True else set()
        for j, (other, _, cluster2, *_) in details.items():
            both = window and other and window[0] < window[1] and other[0] < other[1] and window[0] < other[1] and other[0] < window[1]
            if i != j and both and cluster == cluster2 and isinstance(cluster, str) and names[i] & names[j]:
                want.add((i, "host_clash"))
    rows = risks.plan_risk_review(plan_table(spark, texts | {900: "[1]", 901: "{"})).collect()
    assert sorted(tuple(x) for x in rows) == sorted(want)
    assert Counter(risk for _, risk in want)["host_clash"] > 20
