"""Reusable column expressions.

Every helper maps Columns to a Column built from Spark's own functions, so it
stays inside whole-stage code generation and can be shared between a batch job
and its streaming twin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latency tags of the workload probes: at or above the first value "SLOW", at or
# above the second "slow" (milliseconds).
SLOW_MS = 1000
SLOWISH_MS = 200

# Alert thresholds per drill type, in milliseconds: (P1 at or above, P2 at or above,
# waiting sessions that force P1 or None).
ALERT_PRESETS: dict[str, tuple[int, int, int | None]] = {
    "skew": (2000, 500, None),
    "bloat": (1000, 200, None),
    "lock": (1000, 200, 3),
}


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double (microsecond exact)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def minute_of(ts: Column) -> Column:
    """Timestamp truncated to its minute (time-zone independent)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 60_000_000) * 60_000_000)


def day_utc(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def md5_bucket(value: Column, n: int) -> Column:
    """Hash bucket of a value: first 8 hex digits of md5(decimal text) mod n.

    Stable across engines and partitionings (unlike Murmur3 ``hash``); NULL stays NULL.
    """
    head = F.substring(F.md5(value.cast("string")), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(n)).cast("int")


def share_pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """round(100 * part / whole, digits) as double, NULL when whole is 0."""
    return F.round(F.lit(100.0) * part / F.when(whole != 0, whole), digits)


def latency_tag(ms: Column) -> Column:
    """'SLOW' at >= 1000 ms, 'slow' at >= 200 ms, '' below, NULL for NULL."""
    return (
        F.when(ms.isNull(), F.lit(None).cast("string"))
        .when(ms >= SLOW_MS, "SLOW")
        .when(ms >= SLOWISH_MS, "slow")
        .otherwise("")
    )


def floor_ratio(ms: Column, baseline_ms: Column) -> Column:
    """Slowdown ratio truncated to one decimal: floor(ms * 10 / baseline) / 10.

    NULL when the baseline is missing or not positive, or the latency is NULL.
    """
    ok = baseline_ms.isNotNull() & (baseline_ms > 0) & ms.isNotNull()
    return F.when(ok, F.floor(ms * 10 / baseline_ms) / 10.0).cast("double")


def alert_level(ms: Column, preset: str, waiting: Column | None = None) -> Column:
    """Alert level P1 / P2 / normal of a latency under a drill preset."""
    p1, p2, waiting_p1 = ALERT_PRESETS[preset]
    cond_p1 = F.coalesce(ms >= p1, F.lit(False))
    if waiting_p1 is not None and waiting is not None:
        cond_p1 = cond_p1 | F.coalesce(waiting >= waiting_p1, F.lit(False))
    return F.when(cond_p1, "P1").when(F.coalesce(ms >= p2, F.lit(False)), "P2").otherwise("normal")


def dead_ratio(live: Column, dead: Column) -> Column:
    """round(dead / (live + dead), 4), NULL when the sum is 0."""
    total = live + dead
    return F.round(dead / F.when(total != 0, total).cast("double"), 4)


def dead_pct(live: Column, dead: Column) -> Column:
    """round(dead / greatest(live, 1) * 100, 1)."""
    return F.round(dead / F.greatest(live, F.lit(1)).cast("double") * 100.0, 1)
