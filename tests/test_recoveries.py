"""Recovery of drills by their type, and deadlocks, against plain loops over made-up samples."""

from __future__ import annotations

import json
import random
from itertools import product

from opslens.operators import deadlocks, recoveries
from opslens.sources.tables import SCHEMAS
from tests.test_live_drills import at, plan_table, session


def expected_recovery(drill, sessions, stats, probes, baseline):
    """The first minute that fits, by trying every snapshot in turn."""
    kind, start, (schema, table) = drill
    for time in sorted({s[0] for s in sessions if s[0] >= at(start)}):
        if any(s[0] == time and s[4] == "drill_holder" for s in sessions):
            continue
        if kind == "dead-tuple-bloat":
            latest = {}
            for s in sorted(stats):
                if s[0] <= time and s[2:4] == (schema, table):
                    latest[s[1]] = s[5]
            if max(latest.values(), default=0) >= 1000:
                continue
        query = "status_region_agg" if kind == "dead-tuple-bloat" else "region_totals"
        later = sorted((p[2], p[0], p[5]) for p in probes if p[2] > time and p[4] == query and p[5] is not None)
        ms, base = later[0][2] if later else None, baseline.get(query)
        minutes = int((time - at(start)).total_seconds() // 60)
        limits = (10, 20) if kind == "dead-tuple-bloat" else (5, 15)
        verdict = None if ms is None or base is None else "recovered" if ms <= 2 * base else "partial"
        return time.replace(tzinfo=None), minutes, ms, verdict, 1 + sum(minutes >= m for m in limits)
    return None, None, None, None, None


def test_recovery_follows_each_types_rule(spark):
    r = random.Random(7)
    tables = [("s", "t"), ("s", "u"), ("x", "never sampled")]
    sessions = []
    for minute in range(0, 400, 4):
        name = "drill_holder" if r.random() < 0.55 or minute > 370 else r.choice(["psql", "Drill_holder"])
        sessions += [(*session("a", minute)[:4], app, *session("a", minute)[5:]) for app in ("psql", name)]
    stats = [
        (at(r.randrange(400)), node, *table, 0, r.choice([0, 999, 1000, 5000, 9000]), 0, 0, 0, 0, None, None)
        for node, table, _ in product("ab", tables[:2], range(25))
    ]
    stats = list({s[:4]: s for s in stats}.values())
    probes = [
        (i, "r", at(r.randrange(380)), 1, r.choice(["status_region_agg", "region_totals", "other"]), r.choice([None, 10, 20, 21, 90]), at(0)) for i in range(150)
    ]
    baseline = {"status_region_agg": 10, "region_totals": 20}
    drills = {i: (r.choice(["dead-tuple-bloat", "barrier-lock"]), r.randrange(-5, 398), r.choice(tables)) for i in range(80)}
    texts = {
        i: json.dumps({"environment": {"window": f"{at(start).isoformat()}/{at(start + 30).isoformat()}"},
                       "fault": {"scenario": kind, "parameters": {"schema": schema, "table": table}}})
        for i, (kind, start, (schema, table)) in drills.items()
    }
    texts |= {100: texts[0].replace(drills[0][0], "data-skew"), 101: "{}", 102: "no json"}
    frames = [spark.createDataFrame(rows, SCHEMAS[n]) for rows, n in ((sessions, "session_samples"), (stats, "table_stats_samples"), (probes, "probe_latency"))]
    base = spark.createDataFrame(list(baseline.items()), "query_name string, baseline_ms long")
    got = {x["plan_id"]: tuple(x)[3:] for x in recoveries.drill_recoveries(plan_table(spark, texts), *frames, base).collect()}
    want = {i: expected_recovery(drill, sessions, stats, probes, baseline) for i, drill in drills.items()}
    assert got == want
    assert {x[-1] for x in want.values()} == {None, 1, 2, 3} and {x[-2] for x in want.values()} == {None, "recovered", "partial"}


def test_deadlocks_equal_mutual_reachability(spark):
    r = random.Random(8)
    locks = []
    for minute in range(120):
        pids = r.randrange(2, 12)
        for _ in range(r.randrange(2, 30)):
            locks.append((at(minute), r.randrange(pids), r.choice(["relation", "tuple"]), r.choice([None, 1, 2, 3, 4, 5]), "ExclusiveLock", r.random() < 0.5))
    want = set()
    for time in {x[0] for x in locks}:
        rows = [x for x in locks if x[0] == time]
        reach = {(w[1], h[1]) for w in rows for h in rows if not w[5] and h[5] and w[1] != h[1] and w[2:4] == h[2:4]}
        while more := {(a, d) for a, b in reach for c, d in reach if b == c} - reach:
            reach |= more
        for pid in {a for a, b in reach if a == b}:
            group = {b for a, b in reach if a == pid and (b, pid) in reach}
            outside = {a for a, b in reach if b == pid} - group
            want.add((time.replace(tzinfo=None), min(group), tuple(sorted(group)), len(group), len(outside)))
    table = spark.createDataFrame(locks + locks[:20], SCHEMAS["lock_samples"])
    got = [(x[0], x[1], tuple(x[2]), x[3], x[4]) for x in deadlocks.deadlocks(table).collect()]
    assert sorted(got) == sorted(want)
    assert len(want) > 10 and any(x[4] for x in want)
    assert deadlocks.deadlocks(table.limit(0)).count() == 0
