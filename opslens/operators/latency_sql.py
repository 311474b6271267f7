"""SQL statements of the latency analytics at their default parameters."""

_DISTINCT = "(SELECT DISTINCT * FROM probe_latency)"

_BASELINE = f"""
SELECT query_name, count(latency_ms) AS samples, CAST(floor(sum(latency_ms) / count(latency_ms)) AS BIGINT) AS baseline_ms
FROM {_DISTINCT} WHERE sampled_at < TIMESTAMPTZ '2026-03-04 00:00:00+00' AND latency_ms IS NOT NULL
GROUP BY query_name
"""

LATENCY_BASELINE_SQL = _BASELINE

LATENCY_SLOWDOWN_SQL = f"""
SELECT p.probe_id, p.run_id, p.sampled_at, p.query_name, p.latency_ms, b.baseline_ms,
       CASE WHEN b.baseline_ms > 0 AND p.latency_ms IS NOT NULL
            THEN CAST(floor(p.latency_ms * 10 / b.baseline_ms) / 10 AS DOUBLE) END AS ratio,
       CASE WHEN p.latency_ms IS NULL THEN NULL WHEN p.latency_ms >= 1000 THEN 'SLOW'
            WHEN p.latency_ms >= 200 THEN 'slow' ELSE '' END AS tag
FROM {_DISTINCT} p LEFT JOIN ({_BASELINE}) b ON p.query_name = b.query_name
"""

ALERT_LEVELS_SQL = f"""
SELECT probe_id, sampled_at, latency_ms,
       CASE WHEN latency_ms >= 1000 THEN 'P1' WHEN latency_ms >= 200 THEN 'P2' ELSE 'normal' END AS level
FROM {_DISTINCT}
"""

LATENCY_QUANTILES_SQL = f"""
SELECT query_name, count(*) AS samples,
       quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99, max(latency_ms) AS max_ms
FROM {_DISTINCT} WHERE latency_ms IS NOT NULL GROUP BY query_name
"""

LATE_PROBE_COUNTS_SQL = f"""
SELECT CAST(to_timestamp(floor(epoch(sampled_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, query_name,
       count(*) AS probes,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sampled_at) > 600000000) AS late,
       max(epoch_us(received_at) - epoch_us(sampled_at)) / 1000000.0 AS max_delay_s
FROM {_DISTINCT} GROUP BY 1, 2
"""

INCIDENT_SPANS_SQL = f"""
WITH a AS (SELECT * FROM {_DISTINCT} WHERE latency_ms >= 1000),
g AS (SELECT *, CASE WHEN lag(sampled_at) OVER (PARTITION BY query_name ORDER BY sampled_at) IS NULL
                       OR epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER (PARTITION BY query_name ORDER BY sampled_at)) >= 300000000
                     THEN 1 ELSE 0 END AS starts
      FROM a),
s AS (SELECT *, sum(starts) OVER (PARTITION BY query_name ORDER BY sampled_at ROWS UNBOUNDED PRECEDING) AS span_no FROM g)
SELECT query_name, min(sampled_at) AS span_start, max(sampled_at) + INTERVAL 5 MINUTE AS span_end,
       count(*) AS probes, max(latency_ms) AS max_ms
FROM s GROUP BY query_name, span_no
"""

STORE_LATENCY_BASELINE_SQL = f"""
WITH st AS (SELECT run_id, min(sampled_at) AS start FROM probe_latency GROUP BY run_id)
SELECT p.run_id, p.query_name, count(*) AS samples, CAST(floor(sum(p.latency_ms) / count(*)) AS BIGINT) AS baseline_ms
FROM {_DISTINCT} p JOIN st ON p.run_id = st.run_id
WHERE p.sampled_at >= st.start AND p.sampled_at < st.start + INTERVAL 60 MINUTE AND p.latency_ms IS NOT NULL
GROUP BY p.run_id, p.query_name
"""

_W = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] WORKLOAD\[(\d+)\] (\S+) 基线 (\d+|\?) ms → (\d+) ms(?: \((\d+\.\d+)x\))?(?: (SLOW|slow))?$"
_D = r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] DDL\[(\d+)\] (\S+) (\d+) ms(?: (BLOCKED|waiting))?$"

PARSE_WORKLOAD_LOG_SQL = f"""
WITH t AS (SELECT line_id, log_file, regexp_replace(line, '[ \\r]+$', '') AS x FROM workload_log),
m AS (SELECT *, regexp_matches(x, '{_W}') AS w, regexp_matches(x, '{_D}') AS d FROM t),
f AS (SELECT line_id, log_file, w, d,
             CASE WHEN w THEN regexp_extract(x, '{_W}', 1) WHEN d THEN regexp_extract(x, '{_D}', 1) END AS ts,
             CASE WHEN w THEN regexp_extract(x, '{_W}', 2) WHEN d THEN regexp_extract(x, '{_D}', 2) END AS worker,
             CASE WHEN w THEN regexp_extract(x, '{_W}', 3) WHEN d THEN regexp_extract(x, '{_D}', 3) END AS name,
             CASE WHEN w THEN regexp_extract(x, '{_W}', 4) END AS b,
             CASE WHEN w THEN regexp_extract(x, '{_W}', 5) WHEN d THEN regexp_extract(x, '{_D}', 4) END AS ms,
             CASE WHEN w THEN regexp_extract(x, '{_W}', 6) END AS ratio,
             CASE WHEN w THEN regexp_extract(x, '{_W}', 7) WHEN d THEN regexp_extract(x, '{_D}', 5) END AS tag
      FROM m)
SELECT line_id, log_file,
       CASE WHEN w OR d THEN CAST(ts || '+00' AS TIMESTAMPTZ) END AS logged_at,
       CASE WHEN w THEN 'WORKLOAD' WHEN d THEN 'DDL' END AS kind,
       CAST(worker AS INTEGER) AS worker, name,
       CASE WHEN b <> '?' THEN CAST(b AS BIGINT) END AS baseline_ms,
       CAST(ms AS BIGINT) AS ms, CAST(nullif(ratio, '') AS DOUBLE) AS ratio, nullif(tag, '') AS tag,
       w OR d AS parsed
FROM f
"""

WORKLOAD_SUMMARY_SQL = f"""
SELECT log_file, kind, name, count(*) AS runs, count(*) FILTER (WHERE tag = 'slow') AS slow,
       count(*) FILTER (WHERE tag = 'SLOW') AS very_slow, count(*) FILTER (WHERE tag = 'waiting') AS waiting,
       count(*) FILTER (WHERE tag = 'BLOCKED') AS blocked, avg(ms) AS avg_ms, max(ratio) AS max_ratio
FROM ({PARSE_WORKLOAD_LOG_SQL}) WHERE parsed GROUP BY log_file, kind, name
"""
