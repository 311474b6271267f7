"""Column expressions shared by batch and streaming operators."""

from opslens.functions.exprs import (
    alert_level,
    day_utc,
    dead_pct,
    dead_ratio,
    floor_ratio,
    latency_tag,
    md5_bucket,
    minute_of,
    seconds_between,
    share_pct,
)

__all__ = [
    "alert_level",
    "day_utc",
    "dead_pct",
    "dead_ratio",
    "floor_ratio",
    "latency_tag",
    "md5_bucket",
    "minute_of",
    "seconds_between",
    "share_pct",
]
