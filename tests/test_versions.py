"""Version log and change rounds: SQL cross-checks and brute-force replays of the rounds."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from opslens.jobs import versions as jobs
from opslens.operators import versions, versions_sql
from opslens.sources import SCHEMAS
from tests.conftest import assert_same_as_sql

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 5, tzinfo=UTC)


@pytest.mark.parametrize(
    "name", ["order_version_intervals", "order_version_accounting", "compact_order_versions", "apply_update_rounds"]
)
def test_versions_match_sql(spark, small_dir, name):
    assert_same_as_sql(getattr(jobs, name)(spark, small_dir), small_dir, getattr(versions_sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["order_version_accounting", "apply_update_rounds"])
def test_versions_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_as_sql(getattr(jobs, name)(spark, odd), odd, getattr(versions_sql, f"{name.upper()}_SQL"))


def test_accounting_laws(spark, small_dir):
    row = jobs.order_version_accounting(spark, small_dir).first()
    assert row.live + row.dead == row.versions and row.reclaimable <= row.dead
    kept = jobs.compact_order_versions(spark, small_dir).count()
    assert kept == row.versions - row.reclaimable


def _orders(spark, rows):
    full = [(oid, t, 1, st, rg, 1, None if a is None else Decimal(a), T0, None, "x") for oid, t, st, rg, a in rows]
    return spark.createDataFrame(full, SCHEMAS["tenant_orders"])


def _replay_updates(status, amount, region, rounds):
    for r in range(1, rounds + 1):
        mode = (r - 1) % 5
        if mode == 0:
            status = "paid" if status == "pending" else "pending"
        elif mode == 1 and amount is not None:
            amount += Decimal("0.01")
        elif mode == 2 and region is not None:
            region = region[6:] if region.startswith("drill_") else "drill_" + region
        elif mode == 3:
            status = "done" if status == "review" else ("pending" if status == "done" else "review")
        elif mode == 4 and amount is not None:
            amount -= Decimal("0.01")
    return status, amount, region


@pytest.mark.parametrize("rounds", [0, 1, 5, 8, 13])
def test_update_rounds_equal_replay(spark, rounds):
    rows = [
        (1, 1, "pending", "east", "1.00"), (2, 1, None, None, None), (3, 1, "review", "drill_drill_x", "0.00"),
        (4, 1, "done", "drillXwest", "-5.10"), (5, 1, " PAID", "drill_", "9.99"),
    ]
    got = {r.order_id: (r.status, r.amount, r.region) for r in
           versions.apply_update_rounds(_orders(spark, rows), rounds=rounds).collect()}
    for oid, _, st, rg, a in rows:
        want = _replay_updates(st, None if a is None else Decimal(a), rg, rounds)
        assert got[oid] == want


def _replay_churn(ranked, rounds, batch, seed_rows, width):
    span = max(seed_rows - batch, 1)
    state = {oid: dict(status=st, amount=a, hits=0, filler="x") for oid, st, a in ranked}
    order = [oid for oid, _, _ in ranked]
    for i in range(1, rounds + 1):
        off = ((i - 1) * batch) % span
        for rn, oid in enumerate(order, start=1):
            if off < rn <= off + batch:
                s = state[oid]
                s["status"] = "S" if s["status"] == "P" else "P"
                if s["amount"] is not None:
                    s["amount"] += (i % 11) * Decimal("0.73")
                s["filler"] = hashlib.md5(f"{oid}{i}".encode()).hexdigest()[0] * width
                s["hits"] += 1
    return state


def test_churn_equals_replay(spark):
    rows = [(oid, 7, "P" if oid % 3 else None, "east", None if oid == 9 else "1.00") for oid in range(1, 31)]
    rows += [(100, 8, "P", "east", "1.00")]
    got = {r.order_id: r for r in versions.churn_tenant_orders(
        _orders(spark, rows), rounds=12, batch=4, seed_rows=20, width=3).collect()}
    ranked = [(oid, st, None if a is None else Decimal(a)) for oid, t, st, _, a in rows if t == 7]
    want = _replay_churn(ranked, 12, 4, 20, 3)
    assert set(got) == set(want)
    for oid, s in want.items():
        g = got[oid]
        assert (g.status, g.amount, g.hits, g.filler) == (s["status"], s["amount"], s["hits"], s["filler"])


def test_churn_items_follow_their_orders(spark):
    orders = _orders(spark, [(oid, 7, "P", "east", "1.00") for oid in range(1, 11)])
    lines = spark.createDataFrame(
        [(100 + o, o, 1, q, Decimal("2.00"), None, "f") for o, q in [(1, 9), (2, None), (3, 1), (10, 0), (77, 1)]],
        SCHEMAS["order_lines"],
    )
    got = {r.item_id: r for r in versions.churn_order_items(
        orders, lines, rounds=3, batch=2, seed_rows=6, item_batch=3, item_width=2).collect()}
    assert 177 not in got
    # offsets 0, 2, 0 with item window 3: ranks 1..3 hit by rounds 1 and 3, ranks 3..5 by round 2.
    assert got[101].hits == 2 and got[101].qty == 2 and got[101].price == Decimal("2.10")
    assert got[102].qty is None and got[102].hits == 2
    assert got[103].hits == 3 and got[103].qty == 4
    assert got[110].hits == 0 and got[110].qty == 0 and got[110].filler == "f"
