"""SQL statements of the version-log queries at their default parameters."""

_VERSIONS = """
WITH d AS (SELECT DISTINCT * FROM order_versions),
v AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS INTEGER) AS version_no,
             lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS valid_to
      FROM d)
"""

ORDER_VERSION_INTERVALS_SQL = _VERSIONS + """
SELECT change_id, order_id, op, version_no, changed_at AS valid_from, valid_to FROM v
"""

ORDER_VERSION_ACCOUNTING_SQL = _VERSIONS + """
, c AS (SELECT count(*) AS versions,
               count(*) FILTER (WHERE valid_to IS NULL AND op <> 'delete') AS live,
               count(*) FILTER (WHERE NOT (valid_to IS NULL AND op <> 'delete') AND valid_to IS NOT NULL
                                  AND valid_to < TIMESTAMPTZ '2026-03-09 00:00:00+00') AS reclaimable
        FROM v)
SELECT versions, live, versions - live AS dead, reclaimable,
       CASE WHEN versions > 0 THEN round(100.0 * (versions - live) / versions, 1) END AS dead_pct
FROM c
"""

COMPACT_ORDER_VERSIONS_SQL = _VERSIONS + """
SELECT change_id, order_id, op, txn_id, status, amount, region, changed_at, received_at, valid_to FROM v
WHERE valid_to IS NULL OR valid_to >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""


def _update_rounds_sql(rounds: int) -> str:
    status, region, delta = "status", "region", 0
    for r in range(1, rounds + 1):
        mode = (r - 1) % 5
        if mode == 0:
            status = f"(CASE WHEN {status} = 'pending' THEN 'paid' ELSE 'pending' END)"
        elif mode == 3:
            status = f"(CASE WHEN {status} = 'review' THEN 'done' WHEN {status} = 'done' THEN 'pending' ELSE 'review' END)"
        elif mode == 2:
            region = (f"(CASE WHEN starts_with({region}, 'drill_') THEN substr({region}, 7) "
                      f"ELSE 'drill_' || {region} END)")
        elif mode == 1:
            delta += 1
        else:
            delta -= 1
    return (f"SELECT order_id, {status} AS status, CAST(amount + {delta} * 0.01 AS DECIMAL(18, 2)) AS amount, "
            f"{region} AS region, TIMESTAMPTZ '2026-03-16 00:00:00+00' AS updated_at FROM tenant_orders")


APPLY_UPDATE_ROUNDS_SQL = _update_rounds_sql(8)
