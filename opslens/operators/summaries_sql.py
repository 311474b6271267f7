"""The summaries of drills, plans and signals as DuckDB SQL, for checking the jobs."""

_CAPTURES = r"""
WITH lines AS (
    SELECT DISTINCT ON (capture_id) capture_id, query_name, sampled_at, string_split_regex(plan, '\r?\n') AS lines
    FROM explain_captures WHERE plan IS NOT NULL
), captures AS (
    SELECT *, CAST(regexp_extract(lines[1], '\(cost=[0-9.]+\.\.([0-9.]+) ', 1) AS DOUBLE) AS cost
    FROM lines WHERE regexp_matches(lines[1], '\(cost=[0-9.]+\.\.[0-9.]+ ')
)"""

_WINDOWS = r"""
windows AS (
    SELECT plan_id, scenario, CAST(trim(t[1]) AS TIMESTAMPTZ) AS window_start, CAST(trim(t[2]) AS TIMESTAMPTZ) AS window_end
    FROM (
        SELECT plan_id, string_split(doc ->> '$.environment.window', '/') AS t,
               CASE WHEN json_type(doc, '$.fault.scenario') = 'VARCHAR' THEN doc ->> '$.fault.scenario' END AS scenario
        FROM fault_plans WHERE json_valid(doc) AND json_type(doc, '$.environment.window') = 'VARCHAR'
    )
    WHERE len(t) = 2 AND regexp_matches(trim(t[1]), 'T[0-9:.]+(Z|[+-][0-9:]+)$') AND regexp_matches(trim(t[2]), 'T[0-9:.]+(Z|[+-][0-9:]+)$')
      AND TRY_CAST(trim(t[1]) AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(trim(t[2]) AS TIMESTAMPTZ) IS NOT NULL
)"""

PLAN_CHANGES_SQL = _CAPTURES + r""", shapes AS (
    SELECT capture_id, query_name, sampled_at, cost,
           list_transform(list_filter(lines, lambda x: contains(x, '(cost=')), lambda x: rtrim(split_part(x, '(cost=', 1), ' ')) AS steps
    FROM captures
), compared AS (
    SELECT *, lag(steps) OVER w AS old_steps, lag(cost) OVER w AS old_cost FROM shapes
    WINDOW w AS (PARTITION BY query_name ORDER BY sampled_at, capture_id)
)
SELECT capture_id, query_name, sampled_at, old_steps, steps AS new_steps, old_cost, cost AS new_cost, cost / nullif(old_cost, 0) AS cost_ratio
FROM compared WHERE old_steps <> steps
"""

DRILL_PLAN_COSTS_SQL = _CAPTURES + "," + _WINDOWS + r""", peaks AS (
    SELECT plan_id, query_name, window_start, window_end, max(cost) AS peak_cost
    FROM windows JOIN captures ON sampled_at >= window_start AND sampled_at < window_end GROUP BY ALL
), costs AS (
    SELECT plan_id, query_name, peak_cost,
           (SELECT c.cost FROM captures c WHERE c.query_name = p.query_name AND c.sampled_at < window_start
            ORDER BY sampled_at DESC, capture_id DESC LIMIT 1) AS baseline_cost,
           (SELECT c.cost FROM captures c WHERE c.query_name = p.query_name AND c.sampled_at >= window_end
            ORDER BY sampled_at, capture_id LIMIT 1) AS after_cost
    FROM peaks p
)
SELECT plan_id, query_name, baseline_cost, peak_cost, after_cost, peak_cost > 1.5 * baseline_cost AS grew,
       abs(after_cost - baseline_cost) <= 0.2 * baseline_cost AS back_to_normal
FROM costs
"""

DRILL_REPORTS_SQL = "WITH" + _WINDOWS + r""", probes AS (SELECT DISTINCT ON (probe_id) * FROM probe_latency),
usual AS (
    SELECT query_name, floor(median(latency_ms)) AS base FROM probes WHERE sampled_at < TIMESTAMPTZ '2026-03-04 00:00:00+00' GROUP BY 1
), measured AS (
    SELECT plan_id, query_name, count(*) AS probes, floor(median(latency_ms)) AS now
    FROM windows JOIN probes ON sampled_at >= window_start AND sampled_at < window_end GROUP BY ALL
), ratios AS (
    SELECT plan_id, query_name, probes, CASE WHEN base > 0 THEN floor(now * 10 / base) / 10 END AS ratio FROM measured LEFT JOIN usual USING (query_name)
), waits AS (
    SELECT sampled_at, count(DISTINCT pid) FILTER (WHERE NOT granted) AS waiting FROM lock_samples GROUP BY 1
)
SELECT plan_id, scenario, window_start, window_end,
       coalesce((SELECT sum(probes) FROM ratios r WHERE r.plan_id = w.plan_id), 0) AS probes,
       (SELECT query_name FROM ratios r WHERE r.plan_id = w.plan_id AND ratio IS NOT NULL ORDER BY ratio DESC, query_name LIMIT 1) AS worst_query,
       (SELECT max(ratio) FROM ratios r WHERE r.plan_id = w.plan_id) AS worst_ratio,
       (SELECT max(waiting) FROM waits WHERE sampled_at >= window_start AND sampled_at < window_end) AS max_waiting,
       (SELECT max(replay_lag_s) FROM replica_lag WHERE sampled_at >= window_start AND sampled_at < window_end) AS max_lag_s,
       (SELECT max(n_dead_tup) FROM table_stats_samples WHERE sampled_at >= window_start AND sampled_at < window_end) AS max_dead_rows
FROM windows w
"""

HEALTH_TIMELINE_SQL = r"""
WITH signals AS (
    SELECT epoch_us(sampled_at) // 600000000 AS i, count(*) AS probes, quantile_cont(latency_ms, 0.95) AS p95_ms,
           NULL::DOUBLE AS pct, NULL::BIGINT AS waiting, NULL::DOUBLE AS oldest, NULL::BIGINT AS dead, NULL::DOUBLE AS lag
    FROM (SELECT DISTINCT ON (probe_id) * FROM probe_latency) GROUP BY 1
    UNION ALL
    SELECT epoch_us(sampled_at) // 600000000, NULL, NULL, round(100.0 * count(*) / 200), NULL,
           max((epoch_us(sampled_at) - epoch_us(xact_start)) / 1000000.0), NULL, NULL
    FROM session_samples GROUP BY sampled_at, node_name
    UNION ALL
    SELECT epoch_us(sampled_at) // 600000000, NULL, NULL, NULL, count(DISTINCT pid) FILTER (WHERE NOT granted), NULL, NULL, NULL
    FROM lock_samples GROUP BY sampled_at
    UNION ALL
    SELECT epoch_us(sampled_at) // 600000000, NULL, NULL, NULL, NULL, NULL, n_dead_tup, NULL FROM table_stats_samples
    UNION ALL
    SELECT epoch_us(sampled_at) // 600000000, NULL, NULL, NULL, NULL, NULL, NULL, replay_lag_s FROM replica_lag
)
SELECT to_timestamp(i * 600) AS interval_start, coalesce(max(probes), 0) AS probes, max(p95_ms), max(pct), max(waiting), max(oldest), max(dead), max(lag)
FROM signals GROUP BY i
"""

TABLE_LOCK_CONTENTION_SQL = r"""
WITH waits AS (SELECT DISTINCT sampled_at, pid, relation FROM lock_samples WHERE NOT granted AND relation IS NOT NULL),
moments AS (SELECT relation, sampled_at, count(*) AS n FROM waits GROUP BY ALL),
blockers AS (
    SELECT DISTINCT h.sampled_at, h.pid, h.relation FROM lock_samples h
    JOIN lock_samples w ON h.granted AND NOT w.granted AND w.sampled_at = h.sampled_at AND w.locktype = h.locktype
                       AND w.relation = h.relation AND w.pid <> h.pid
), named AS (
    SELECT relation, application_name, count(*) AS times FROM blockers
    JOIN (SELECT DISTINCT sampled_at, pid, application_name FROM session_samples WHERE application_name IS NOT NULL) USING (sampled_at, pid) GROUP BY ALL
)
SELECT m.relation, any_value(s.nspname), any_value(c.relname), CAST(sum(n) AS BIGINT), count(*), max(n),
       (SELECT sampled_at FROM moments x WHERE x.relation = m.relation ORDER BY n DESC, sampled_at LIMIT 1),
       (SELECT application_name FROM named x WHERE x.relation = m.relation ORDER BY times DESC, application_name LIMIT 1)
FROM moments m LEFT JOIN relation_catalog c ON c.oid = m.relation LEFT JOIN namespace_catalog s ON s.oid = c.relnamespace GROUP BY m.relation
"""
