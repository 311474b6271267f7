"""Partial update rounds and twin tables against plain loops over the same orders."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opslens.operators import partial_updates, twins
from opslens.session import run_dir
from opslens.sources import read_table


@pytest.mark.parametrize("low, high", [(0, 3000), (-(2**63), 2**63 - 1), (5, 5)])
def test_nth_key_equals_sorting(spark, low, high):
    r = random.Random(4)
    rows = [(r.choice([r.randint(low, high), low, high]), i) for i in range(400)]
    table = spark.createDataFrame(rows, "rank long, id long")
    for n in (1, 2, 200, 399, 400):
        assert tuple(partial_updates.nth_key(table, "rank", ["rank", "id"], n, sorted_rows=10)) == sorted(rows)[n - 1]
    assert partial_updates.nth_key(table, "rank", ["rank", "id"], 0) is None
    assert partial_updates.nth_key(table, "rank", ["rank", "id"], 401) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dead_tuple_rounds_equal_a_replay(spark, data_root, folder):
    orders = read_table(spark, f"{data_root}/{folder}", "tenant_orders")
    rows = {x["order_id"]: [x["status"], x["amount"], x["region"], x["updated_at"], 0] for x in orders.collect()}
    n = len(rows) * 40 // 100
    as_of = orders.select(F.lit(partial_updates.DEFAULT_AS_OF).cast("timestamp")).first()[0]
    for number in range(1, 6):
        draw = lambda i, number=number: (hashlib.md5(f"{i}{number}".encode()).hexdigest(), i)
        for i in sorted(rows, key=None if number < 4 else draw)[:n]:
            row = rows[i]
            row[3:] = as_of, row[4] + 1
            if number in (1, 4):
                row[0] = "processing" if number == 1 else "review"
            elif number in (2, 5) and row[1] is not None:
                row[1] += Decimal("0.01") * (1 if number == 2 else -1)
            elif number == 3 and row[2] is not None:
                row[2] = "drill_" + row[2]
    got = {x["order_id"]: list(x)[1:] for x in partial_updates.dead_tuple_rounds(orders).collect()}
    assert got == rows
    assert sum(x[-1] for x in got.values()) == 5 * n
    assert partial_updates.dead_tuple_rounds(orders.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_twins_hold_the_same_orders_and_agree(spark, data_root, folder):
    orders = read_table(spark, f"{data_root}/{folder}", "tenant_orders")
    base = run_dir(spark, "twins-test")
    balanced, skewed = twins.write_twins(orders, base, skew_pct=70)
    assert balanced.exceptAll(skewed.select(balanced.columns)).count() == 0 and balanced.count() == skewed.count() == orders.count()
    want = defaultdict(list)
    for x in orders.collect():
        if int(hashlib.md5(str(x["order_id"]).encode()).hexdigest()[:8], 16) % 100 < 70:
            want[x["region"]].append(x["amount"])
    got = {x["region"]: x for x in twins.compare_twins(balanced, skewed, base).collect()}
    assert got.keys() == want.keys()
    for region, amounts in want.items():
        known = [a for a in amounts if a is not None]
        x = got[region]
        assert x["balanced_orders"] == x["skewed_orders"] == len(amounts)
        assert x["balanced_avg"] == x["skewed_avg"] == (pytest.approx(float(sum(known)) / len(known)) if known else None)
        assert x["balanced_ms"] > 0 and x["skewed_ms"] > 0
