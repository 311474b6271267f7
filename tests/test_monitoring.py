"""Snapshot analytics against SQL; root blockers against a brute-force graph walk."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from opslens.jobs import monitoring as jobs
from opslens.operators import blocking, monitoring, monitoring_sql
from opslens.sources import SCHEMAS
from tests.conftest import assert_same_as_sql

NAMES = [
    "sessions_by_name_or_text", "vacuum_blockers",
    "stale_drill_sessions", "table_health_report", "bloat_candidates", "dead_ratio_report", "session_report",
    "table_stat_deltas", "waiting_sessions", "exclusive_holders", "wait_chain", "waiting_count",
    "connection_pct", "max_replica_lag", "oldest_snapshot", "long_transactions", "slow_active_queries",
]


@pytest.mark.parametrize("name", NAMES)
def test_monitoring_matches_sql(spark, small_dir, name):
    sql = getattr(monitoring_sql, f"{name.upper()}_SQL")
    assert_same_as_sql(getattr(jobs, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", ["waiting_sessions", "exclusive_holders", "wait_chain", "oldest_snapshot", "stale_drill_sessions", "sessions_by_name_or_text"])
def test_monitoring_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, getattr(monitoring_sql, f"{name.upper()}_SQL"))


def _longest_simple_path_to(root, incoming):
    best = 0

    def walk(node, seen, length):
        nonlocal best
        best = max(best, length)
        for prev in incoming[node]:
            if prev not in seen:
                walk(prev, seen | {prev}, length + 1)

    walk(root, {root}, 0)
    return best


def brute_force_roots(edges):
    by_snap = defaultdict(set)
    for s, w, b in edges:
        by_snap[s].add((w, b))
    out = {}
    for s, es in by_snap.items():
        incoming, outgoing = defaultdict(set), defaultdict(set)
        for w, b in es:
            incoming[b].add(w)
            outgoing[w].add(b)
        for root in [p for p in incoming if not outgoing[p]]:
            seen, todo = set(), [root]
            while todo:
                for prev in incoming[todo.pop()]:
                    if prev not in seen and prev != root:
                        seen.add(prev)
                        todo.append(prev)
            out[(s, root)] = (len(seen), _longest_simple_path_to(root, incoming))
    return out


def test_root_blockers_equal_brute_force(spark, small_dir):
    locks = spark.read.parquet(f"{small_dir}/lock_samples.parquet")
    edges = [(r.sampled_at, r.waiting_pid, r.blocking_pid) for r in monitoring.wait_chain(locks).collect()]
    want = brute_force_roots(edges)
    got = {(r.sampled_at, r.root_pid): (r.blocked_sessions, r.depth) for r in jobs.root_blockers(spark, small_dir).collect()}
    assert got == want


def test_root_blockers_with_cycle_and_chain(spark):
    t = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)

    def lock(pid, granted, rel):
        return (t, pid, "relation", rel, "AccessExclusiveLock", granted)

    # 1 holds r1; 2 waits on r1 and holds r2; 3 and 4 wait on r2; 5 and 6 form a cycle over r3/r4
    # and 5 also waits on r2.
    rows = [lock(1, True, 1), lock(2, False, 1), lock(2, True, 2), lock(3, False, 2), lock(4, False, 2),
            lock(5, True, 3), lock(6, False, 3), lock(6, True, 4), lock(5, False, 4), lock(5, False, 2)]
    locks = spark.createDataFrame(rows, SCHEMAS["lock_samples"])
    got = {(r.root_pid): (r.blocked_sessions, r.depth) for r in monitoring.root_blockers(locks).collect()}
    assert got == {1: (5, 3)}


def test_root_blockers_of_a_dense_snapshot(spark):
    """Made-up locks of 25 sessions, each waiting for all before it: more paths than could ever be listed."""
    t = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(t, pid, "relation", relation, "ExclusiveLock", pid == relation) for relation in range(25) for pid in range(relation, 25)]
    got = monitoring.root_blockers(spark.createDataFrame(rows, SCHEMAS["lock_samples"])).collect()
    assert [(r.root_pid, r.blocked_sessions, r.depth) for r in got] == [(0, 24, 24)]


def test_root_blockers_of_a_large_deadlock(spark):
    """Made-up locks: 40 sessions share a relation with session 0, and each waits for the others to let go of it."""
    t = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(t, pid, "relation", 7, "ShareLock", True) for pid in range(41)]
    rows += [(t, pid, "relation", 7, "ExclusiveLock", False) for pid in range(1, 41)]
    got = monitoring.root_blockers(spark.createDataFrame(rows, SCHEMAS["lock_samples"])).collect()
    assert [(r.sampled_at.timestamp(), r.root_pid, r.blocked_sessions, r.depth) for r in got] == [(t.timestamp(), 0, 40, 40)]


def test_roots_of_random_locks_equal_brute_force():
    """Small made-up snapshots, most of them with deadlocks, some with several apart from one another."""
    rnd = random.Random(5)
    for _ in range(600):
        sessions, objects, locks = rnd.choice([(4, 3, 8), (7, 3, 12), (7, 5, 16), (9, 6, 18), (8, 8, 20)])
        rows = [(rnd.randrange(sessions), rnd.randrange(objects), rnd.random() < 0.55) for _ in range(locks)]
        edges = [(0, a, b) for a, x, held in rows if not held for b, y, holds in rows if holds and x == y and a != b]
        want = {pid: found for (_, pid), found in brute_force_roots(edges).items()}
        got = blocking.roots(*zip(*rows, strict=True))
        assert {pid: (blocked, depth) for pid, blocked, depth in got} == want, rows
