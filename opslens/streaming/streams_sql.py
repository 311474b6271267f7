"""SQL statements of the final tables the streaming jobs produce over a whole feed."""

from opslens.operators.latency_sql import INCIDENT_SPANS_SQL, LATENCY_SLOWDOWN_SQL

DEDUP_PROBES_STREAM_SQL = "SELECT DISTINCT * FROM probe_latency"

PROBE_METRICS_PER_INTERVAL_SQL = """
SELECT to_timestamp(floor(epoch(sampled_at) / 30) * 30) AS interval_start,
       to_timestamp(floor(epoch(sampled_at) / 30) * 30 + 30) AS interval_end,
       query_name, count(*) AS probes, count(latency_ms) AS nonnull,
       quantile_cont(latency_ms, 0.95) AS p95, max(latency_ms) AS max_ms
FROM (SELECT DISTINCT * FROM probe_latency) GROUP BY 1, 2, 3
"""

LATENCY_SLOWDOWN_STREAM_SQL = LATENCY_SLOWDOWN_SQL

INCIDENT_SPANS_STREAM_SQL = INCIDENT_SPANS_SQL

LAG_BREACHES_STREAM_SQL = """
SELECT to_timestamp(floor(epoch(sampled_at) / 60) * 60) AS minute, max(replay_lag_s) AS max_lag_s,
       count(DISTINCT node_name) FILTER (WHERE replay_lag_s > 30) AS nodes
FROM replica_lag GROUP BY 1 HAVING max(replay_lag_s) > 30
"""

ORDER_CHANGE_RATE_STREAM_SQL = """
SELECT to_timestamp(floor(epoch(changed_at) / 60) * 60) AS minute, op,
       count(DISTINCT change_id) AS changes, count(DISTINCT order_id) AS orders
FROM order_versions GROUP BY 1, 2
"""

INGEST_ORDER_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM order_versions WHERE op IN ('insert', 'update', 'delete')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM v) WHERE rn = 1)
SELECT order_id, status, amount, region, changed_at, change_id FROM w WHERE op <> 'delete'
UNION ALL
SELECT o.order_id, o.status, o.amount, o.region, NULL, NULL FROM tenant_orders o
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.order_id = o.order_id)
"""
