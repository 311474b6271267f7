"""Deadlocks: sessions that block one another in a circle."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reached(starts: Iterable, edges: dict, seen: set) -> list:
    """All nodes that a walk from ``starts`` newly sees, each after those found from it."""
    order, stack = [], [(s, None) for s in starts]
    while stack:
        node, rest = stack.pop()
        if rest is None:
            if node in seen:
                continue
            seen.add(node)
            rest = iter(edges.get(node, ()))
        for other in rest:
            if other not in seen:
                stack += [(node, rest), (other, None)]
                break
        else:
            order.append(node)
    return order


def circles(locks: pd.DataFrame) -> list[tuple[list[int], int]]:
    """Sorted pids of each deadlock among one snapshot's locks, and how many other pids reach it.

    Sessions point to the objects they wait for, and these to the sessions that hold them, so
    there are no more edges than locks.
    """
    forward, backward = {}, {}
    for pid, thing, granted in zip(locks["pid"].tolist(), locks["object"].tolist(), locks["granted"].tolist(), strict=True):
        a, b = ((thing, "object"), pid) if granted else (pid, (thing, "object"))
        forward.setdefault(a, set()).add(b)
        backward.setdefault(b, set()).add(a)
    found, seen = [], set()
    for node in reversed(reached(forward, forward, set())):  # from the ends of chains back to their starts
        group = sorted(x for x in reached([node], backward, seen) if not isinstance(x, tuple))
        if len(group) > 1:
            above = {x for x in reached(group, backward, set()) if not isinstance(x, tuple)}
            found.append((group, len(above) - len(group)))
    return found


def deadlocks(locks: DataFrame) -> DataFrame:
    """One row per snapshot and deadlock: its sessions, and how many others it holds up for good.

    Only snapshots in which two sessions both wait and block are looked at more closely, each on
    its own: it holds no more locks than the server's lock table has room for.
    """
    thing = F.xxhash64("locktype", F.coalesce(F.col("relation").cast("string"), F.lit("none"))).alias("object")
    moment = F.unix_micros("sampled_at").alias("moment")  # as a number, for pandas knows some local times twice
    rows = locks.select(moment, "pid", thing, "granted").distinct()
    both = rows.groupBy("moment", "pid").agg(F.count_distinct("granted").alias("sides")).where("sides = 2")
    suspect = both.groupBy("moment").count().where("count > 1").select("moment")

    def find(snapshot: pd.DataFrame) -> pd.DataFrame:
        at = snapshot["moment"].iloc[0]
        rows = [(at, pids[0], pids, len(pids), held_up) for pids, held_up in circles(snapshot)]
        return pd.DataFrame(rows, columns=["moment", "first_pid", "pids", "sessions", "held_up"])

    found = rows.join(suspect, "moment").groupBy("moment").applyInPandas(
        find, "moment bigint, first_pid bigint, pids array<bigint>, sessions bigint, held_up bigint"
    )
    return found.select(F.timestamp_micros("moment").alias("sampled_at"), "first_pid", "pids", "sessions", "held_up")
