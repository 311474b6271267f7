"""SQL statements of the probe-pack queries at their default parameters.

Each statement states, over the raw tables registered as views under their own
names, what the matching operator in ``pack.py`` returns.  They are written in
plain ANSI SQL so an independent engine can run them as a cross-check.
"""

TOTAL_ROWS_SQL = "SELECT count(*) AS rows FROM tenant_orders"

REGION_SUMMARY_SQL = """
SELECT region, count(*) AS orders, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM tenant_orders WHERE status = 'pending' GROUP BY region
"""

STATUS_REGION_AVG_SQL = """
SELECT count(*) AS orders, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM tenant_orders WHERE status = 'pending' AND region = 'east'
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, total, orders
FROM (SELECT customer_id, sum(amount) AS total, count(*) AS orders
      FROM tenant_orders GROUP BY customer_id)
ORDER BY total DESC NULLS LAST, customer_id
LIMIT 100
"""

STATUS_REGION_MATRIX_SQL = """
SELECT status, region, count(*) AS orders, CAST(avg(amount) AS DOUBLE) AS avg_amount
FROM tenant_orders GROUP BY status, region
"""

REGION_TOTALS_SQL = """
SELECT region, count(*) AS orders, sum(amount) AS total_amount FROM tenant_orders GROUP BY region
"""

TENANT_STATUS_RECENT_SQL = """
SELECT CAST(7 AS INTEGER) AS tenant_id, 'pending' AS status, count(*) AS orders, sum(amount) AS total_amount
FROM tenant_orders
WHERE tenant_id = 7 AND status = 'pending'
  AND created_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 1440 MINUTE
"""

ACTIVE_TENANT_ROWS_SQL = """
SELECT CAST(7 AS INTEGER) AS tenant_id, count(*) AS active_rows
FROM tenant_orders WHERE tenant_id = 7 AND status IN ('pending', 'paid')
"""

LOAD_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM tenant_orders) AS orders,
       (SELECT min(order_id) FROM tenant_orders) AS min_order_id,
       (SELECT max(order_id) FROM tenant_orders) AS max_order_id,
       (SELECT count(*) FROM order_lines) AS lines,
       (SELECT count(*) FROM order_lines l
         WHERE NOT EXISTS (SELECT 1 FROM tenant_orders o WHERE o.order_id = l.order_id)) AS orphan_lines
"""

POINT_LOOKUP_SQL = "SELECT * FROM tenant_orders WHERE order_id = 1"

RANGE_LOOKUP_SQL = """
SELECT order_id, customer_id, status, amount, created_at FROM tenant_orders
WHERE amount > 5000 AND region = 'east' ORDER BY order_id LIMIT 100
"""

LATEST_ORDERS_SQL = """
SELECT order_id, customer_id, status, amount, created_at FROM tenant_orders
ORDER BY created_at DESC, order_id LIMIT 100
"""

CUSTOMER_LATEST_ORDERS_SQL = """
SELECT order_id, status, amount, created_at FROM tenant_orders
WHERE customer_id = 10 AND status = 'pending'
ORDER BY created_at DESC, order_id LIMIT 20
"""

SAMPLE_ORDERS_SQL = """
SELECT order_id, md5(CAST(order_id AS VARCHAR) || 's') AS draw FROM tenant_orders
ORDER BY draw, order_id LIMIT 1000
"""

SLICE_TENANT_ROWS_SQL = """
SELECT rn, order_id, status, amount FROM (
  SELECT row_number() OVER (ORDER BY order_id) AS rn, order_id, status, amount
  FROM tenant_orders WHERE tenant_id = 7)
WHERE rn > 0 AND rn <= 5000
"""

PAIRED_ROWS_SQL = """
SELECT a.order_id AS left_order_id, b.order_id AS right_order_id, a.customer_id,
       a.amount AS left_amount, b.amount AS right_amount
FROM tenant_orders a JOIN tenant_orders b ON a.customer_id = b.customer_id
WHERE a.status = 'pending' AND b.status = 'paid'
ORDER BY a.order_id, b.order_id LIMIT 100
"""

PAIRED_COUNT_BY_REGION_SQL = """
SELECT a.region, count(*) AS pairs
FROM tenant_orders a JOIN tenant_orders b ON a.customer_id = b.customer_id
WHERE a.status = 'pending' AND b.status = 'paid'
GROUP BY a.region
"""

CUSTOMER_PAIR_COUNTS_SQL = """
SELECT customer_id, l AS left_orders, r AS right_orders, l * r AS pairs FROM (
  SELECT customer_id, count(*) FILTER (WHERE status = 'pending') AS l,
         count(*) FILTER (WHERE status = 'paid') AS r
  FROM tenant_orders GROUP BY customer_id)
WHERE l > 0 AND r > 0
"""

ROWS_OF_SAMPLED_CUSTOMERS_SQL = """
SELECT order_id, customer_id, status, amount, created_at FROM tenant_orders
WHERE customer_id IN (SELECT customer_id FROM (
  SELECT customer_id FROM tenant_orders WHERE status = 'pending' ORDER BY order_id LIMIT 10))
"""

GROSS_BY_ORDER_SQL = """
SELECT o.order_id, count(*) AS lines, CAST(sum(l.qty * l.price) AS DECIMAL(38, 2)) AS gross
FROM tenant_orders o JOIN order_lines l ON o.order_id = l.order_id
WHERE o.tenant_id = 7 AND o.status = 'pending' AND o.created_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
GROUP BY o.order_id
ORDER BY gross DESC NULLS LAST, o.order_id LIMIT 20
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT item_id, order_id, sku_id FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM tenant_orders o WHERE o.order_id = l.order_id)
"""

RELATION_SIZES_SQL = """
SELECT n.nspname, r.relname, r.relkind, r.table_bytes, r.index_bytes, r.total_bytes,
       r.total_bytes / 1048576.0 AS total_mb
FROM relation_catalog r JOIN namespace_catalog n ON r.relnamespace = n.oid
ORDER BY r.total_bytes DESC, r.relname
"""
