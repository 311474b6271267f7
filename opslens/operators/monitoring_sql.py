"""SQL statements of the snapshot analytics at their default parameters."""

_SECS = "(epoch_us({end}) - epoch_us({start})) / 1000000.0"

STALE_DRILL_SESSIONS_SQL = """
SELECT sampled_at, count(*) FILTER (WHERE starts_with(application_name, 'drill_')) AS drill_sessions,
       count(*) FILTER (WHERE application_name = 'drill_holder') AS holders
FROM session_samples GROUP BY sampled_at
"""

_LATEST_STATS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_name, schemaname, relname ORDER BY sampled_at DESC) AS rn
               FROM table_stats_samples) WHERE rn = 1
"""

TABLE_HEALTH_REPORT_SQL = f"""
SELECT sampled_at, node_name, schemaname, relname, n_live_tup, n_dead_tup, vacuum_count, autovacuum_count,
       analyze_count, autoanalyze_count, last_autovacuum, last_autoanalyze FROM ({_LATEST_STATS})
"""

BLOAT_CANDIDATES_SQL = f"""
SELECT node_name, schemaname, relname, n_live_tup, n_dead_tup,
       round(n_dead_tup / greatest(n_live_tup, 1)::DOUBLE * 100, 1) AS dead_pct, last_autovacuum
FROM ({_LATEST_STATS}) WHERE n_dead_tup > 10000
"""

DEAD_RATIO_REPORT_SQL = """
SELECT sampled_at, node_name, schemaname, relname,
       round(n_dead_tup / nullif(n_live_tup + n_dead_tup, 0)::DOUBLE, 4) AS dead_ratio,
       round(n_dead_tup / greatest(n_live_tup, 1)::DOUBLE * 100, 1) AS dead_pct
FROM table_stats_samples
"""

SESSION_REPORT_SQL = f"""
WITH upto AS (SELECT * FROM session_samples WHERE sampled_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
latest AS (SELECT node_name, max(sampled_at) AS sampled_at FROM upto GROUP BY node_name)
SELECT u.node_name, u.sampled_at, u.pid, u.application_name, u.state,
       {_SECS.format(start='u.xact_start', end='u.sampled_at')} AS xact_age_s,
       {_SECS.format(start='u.query_start', end='u.sampled_at')} AS query_age_s
FROM upto u JOIN latest l ON u.node_name = l.node_name AND u.sampled_at = l.sampled_at
WHERE u.application_name IN ('drill_holder', 'drill_worker_1', 'drill_worker_2', 'drill_worker_3',
                             'drill_worker_4', 'drill_ddl_1', 'drill_ddl_2')
"""

TABLE_STAT_DELTAS_SQL = """
SELECT sampled_at, node_name, schemaname, relname, n_dead_tup,
       n_dead_tup - lag(n_dead_tup) OVER w AS delta_prev,
       n_dead_tup - first_value(n_dead_tup) OVER w AS delta_first,
       autovacuum_count - lag(autovacuum_count) OVER w AS vacuums_since_prev
FROM table_stats_samples
WINDOW w AS (PARTITION BY node_name, schemaname, relname ORDER BY sampled_at
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_PICK = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sampled_at, pid ORDER BY query_start, application_name) AS rn
               FROM session_samples) WHERE rn = 1
"""

WAITING_SESSIONS_SQL = f"""
WITH w AS (SELECT sampled_at, pid, count(*) AS waiting_locks FROM lock_samples WHERE NOT granted GROUP BY sampled_at, pid)
SELECT w.sampled_at, w.pid, w.waiting_locks, s.application_name,
       {_SECS.format(start='s.query_start', end='s.sampled_at')} AS wait_s
FROM w JOIN ({_PICK}) s ON w.sampled_at = s.sampled_at AND w.pid = s.pid
"""

EXCLUSIVE_HOLDERS_SQL = f"""
WITH h AS (SELECT sampled_at, pid, list_sort(list(DISTINCT mode)) AS modes, count(DISTINCT relation) AS relations
           FROM lock_samples WHERE granted AND mode LIKE '%Exclusive%' GROUP BY sampled_at, pid)
SELECT h.sampled_at, h.pid, h.modes, h.relations, s.application_name,
       {_SECS.format(start='s.xact_start', end='s.sampled_at')} AS hold_s
FROM h JOIN ({_PICK}) s ON h.sampled_at = s.sampled_at AND h.pid = s.pid
"""

WAIT_CHAIN_SQL = """
SELECT w.sampled_at, w.pid AS waiting_pid, h.pid AS blocking_pid, w.locktype, w.relation, count(*) AS pairs
FROM lock_samples w JOIN lock_samples h
  ON w.sampled_at = h.sampled_at AND w.locktype = h.locktype AND w.relation IS NOT DISTINCT FROM h.relation
 AND w.pid <> h.pid
WHERE NOT w.granted AND h.granted
GROUP BY w.sampled_at, w.pid, h.pid, w.locktype, w.relation
"""

WAITING_COUNT_SQL = """
SELECT sampled_at, count(DISTINCT pid) FILTER (WHERE NOT granted) AS waiting_sessions,
       count(*) FILTER (WHERE NOT granted) AS waiting_locks
FROM lock_samples GROUP BY sampled_at
"""

CONNECTION_PCT_SQL = """
SELECT sampled_at, node_name, count(*) AS sessions, CAST(round(100.0 * count(*) / 200) AS DOUBLE) AS pct,
       round(100.0 * count(*) / 200) > 80 AS over_limit
FROM session_samples GROUP BY sampled_at, node_name
"""

MAX_REPLICA_LAG_SQL = """
SELECT to_timestamp(floor(epoch(sampled_at) / 60) * 60) AS minute, count(*) AS samples,
       coalesce(max(replay_lag_s), 0) AS max_lag_s, coalesce(max(replay_lag_s), 0) > 60 AS over_limit
FROM replica_lag GROUP BY 1
"""

OLDEST_SNAPSHOT_SQL = f"""
SELECT sampled_at, node_name, min(xact_start) AS oldest_xact_start,
       min(pid) FILTER (WHERE xact_start = m) AS holder_pid,
       {_SECS.format(start='min(xact_start)', end='sampled_at')} AS age_s
FROM (SELECT *, min(xact_start) OVER (PARTITION BY sampled_at, node_name) AS m FROM session_samples)
GROUP BY sampled_at, node_name
"""

LONG_TRANSACTIONS_SQL = f"""
SELECT sampled_at, node_name, pid, state, application_name,
       {_SECS.format(start='xact_start', end='sampled_at')} AS xact_age_s,
       coalesce(state = 'idle in transaction', false) AS idle_in_txn
FROM session_samples
WHERE xact_start IS NOT NULL AND epoch_us(sampled_at) - epoch_us(xact_start) > 300000000
"""

SLOW_ACTIVE_QUERIES_SQL = f"""
SELECT sampled_at, node_name, pid, application_name,
       {_SECS.format(start='query_start', end='sampled_at')} AS run_s, left(query, 60) AS query_head
FROM session_samples
WHERE state = 'active' AND epoch_us(sampled_at) - epoch_us(query_start) > 3000000
"""

SESSIONS_BY_NAME_OR_TEXT_SQL = f"""
SELECT sampled_at, node_name, pid, state, application_name, backend_xmin,
       {_SECS.format(start='query_start', end='sampled_at')} AS run_s, left(query, 80) AS query_head
FROM session_samples WHERE application_name = 'drill_holder' OR contains(lower(query), 'vacuum')
"""

VACUUM_BLOCKERS_SQL = f"""
WITH t AS (
    SELECT t.*, (SELECT max(s.sampled_at) FROM session_samples s
                 WHERE s.node_name = t.node_name AND s.sampled_at <= t.sampled_at) AS snapshot_at
    FROM table_stats_samples t WHERE n_dead_tup > 10000
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY node_name, sampled_at ORDER BY xact_start, pid, application_name) AS rn
    FROM session_samples WHERE xact_start IS NOT NULL
)
SELECT t.sampled_at, t.node_name, t.schemaname, t.relname, t.n_dead_tup, t.last_autovacuum, t.snapshot_at,
       r.pid AS blocker_pid, r.application_name AS blocker_app,
       {_SECS.format(start='r.xact_start', end='t.snapshot_at')} AS xact_age_s
FROM t LEFT JOIN ranked r ON r.rn = 1 AND r.node_name = t.node_name AND r.sampled_at = t.snapshot_at
    AND r.xact_start < r.sampled_at - INTERVAL 5 MINUTE
"""
