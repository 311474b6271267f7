"""As-of lookups against small state series, checked against a brute-force scan."""

from __future__ import annotations

import datetime as dt

from opslens.operators.asof import asof_attach, asof_join_each

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _t(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def _brute(left, series):
    out = []
    for pid, ts in left:
        vals = []
        for rows in series:
            best = None
            for when, v in rows:
                if ts is not None and when <= ts and (best is None or when >= best[0]):
                    best = (when, v)
            vals.append(None if best is None else best[1])
        out.append((pid, *vals))
    return sorted(out, key=str)


def test_attach_matches_brute_force(spark):
    # Made-up probe times (minutes from T0): before any change, at a change instant,
    # inside empty hours, far after the last change, and one without a time.
    left_times = [-30, 0, 5, 59, 60, 61, 125, 130, 400, 1000, 1000, None]
    left = [(i, _t(m)) for i, m in enumerate(left_times)]
    dead = [(_t(0), True), (_t(61), False), (_t(130), None), (_t(131), True)]
    holders = [(_t(5), 0), (_t(59), 2), (_t(400), 0)]
    left_df = spark.createDataFrame(left, "probe_id int, sampled_at timestamp")
    dead_df = spark.createDataFrame(dead, "snap_at timestamp, dead_ok boolean")
    holders_df = spark.createDataFrame(holders, "snap_at timestamp, holders int")
    rights = [(dead_df, "snap_at", "dead_ok"), (holders_df, "snap_at", "holders")]
    want = _brute(left, [dead, holders])
    for fn in (asof_attach, asof_join_each):
        got = sorted((tuple(r) for r in fn(left_df, rights, "sampled_at").select("probe_id", "dead_ok", "holders").collect()), key=str)
        assert got == want, fn.__name__
