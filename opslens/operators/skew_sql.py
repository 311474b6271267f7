"""SQL statements of the skew reports at their default parameters (over order_lines)."""

_BUCKET = "CAST(('0x' || substr(md5(CAST({c} AS VARCHAR)), 1, 8)) AS BIGINT) % {n}"

BUCKET_SHARES_SQL = f"""
WITH b AS (SELECT CAST({_BUCKET.format(c='sku_id', n=8)} AS INTEGER) AS bucket FROM order_lines)
SELECT bucket, count(*) AS rows, round(100.0 * count(*) / (SELECT count(*) FROM order_lines), 1) AS share_pct
FROM b GROUP BY bucket
"""

SKEW_VERDICT_SQL = f"""
WITH b AS (SELECT CAST({_BUCKET.format(c='sku_id', n=8)} AS INTEGER) AS bucket FROM order_lines),
     c AS (SELECT bucket, count(*) AS rows FROM b WHERE bucket IS NOT NULL GROUP BY bucket),
     t AS (SELECT count(*) AS total FROM order_lines)
SELECT CAST(count(*) AS INTEGER) AS buckets, max(rows) AS max_rows, min(rows) AS min_rows,
       round(100.0 * max(rows) / max(t.total), 1) AS max_share_pct,
       CAST(max(rows) - min(rows) AS DOUBLE) / max(rows) AS skew_factor,
       round(100.0 * max(rows) / max(t.total), 1) <= 50 AS balanced
FROM c, t
"""

VALUE_SHARES_SQL = """
SELECT CAST(sku_id AS VARCHAR) AS value, count(*) AS rows,
       round(100.0 * count(*) / (SELECT count(*) FROM order_lines), 1) AS share_pct
FROM order_lines GROUP BY sku_id
"""

SKU_LINE_TOTALS_SQL = """
SELECT sku_id, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS qty,
       CAST(sum(qty * price) AS DECIMAL(38, 2)) AS gross
FROM order_lines GROUP BY sku_id
"""

_RANK_ONE = """
SELECT '{c}' AS column_name,
       (SELECT count(DISTINCT {c}) FROM order_lines) AS distinct_values,
       (SELECT round(100.0 * max(k) / sum(k), 1) FROM (SELECT count(*) AS k FROM order_lines GROUP BY {c})) AS top_share_pct,
       (SELECT round(100.0 * max(k) / (SELECT count(*) FROM order_lines), 1) FROM (
           SELECT count(*) AS k FROM order_lines WHERE {c} IS NOT NULL GROUP BY {bucket})) AS max_bucket_share_pct
"""

RANK_PARTITION_KEYS_SQL = (
    "WITH s AS ("
    + " UNION ALL ".join(_RANK_ONE.format(c=c, bucket=_BUCKET.format(c=c, n=8)) for c in ("item_id", "order_id", "sku_id", "qty"))
    + """), e AS (SELECT *, coalesce(distinct_values >= 800 AND top_share_pct <= 10, false) AS eligible FROM s)
SELECT column_name AS "column", distinct_values, top_share_pct, max_bucket_share_pct, eligible,
       CAST(row_number() OVER (ORDER BY eligible DESC, max_bucket_share_pct ASC NULLS LAST,
                               distinct_values DESC, column_name) AS INTEGER) AS rank
FROM e"""
)


COLOCATED_ORDER_GROSS_SQL = """
SELECT o.order_id, l.lines, l.gross FROM tenant_orders o
JOIN (SELECT order_id, count(*) AS lines, CAST(sum(qty * price) AS DECIMAL(38, 2)) AS gross
      FROM order_lines GROUP BY order_id) l ON o.order_id = l.order_id
"""

SALTED_SKU_JOIN_SQL = f"""
SELECT l.item_id, l.order_id, l.sku_id, l.qty, l.price, o.tenant_id, o.customer_id, o.status, o.region, o.created_at,
       t.lines AS product_lines, t.qty AS product_qty, t.gross AS product_gross
FROM order_lines l JOIN tenant_orders o ON o.order_id = l.order_id JOIN ({SKU_LINE_TOTALS_SQL}) t ON t.sku_id = l.sku_id
"""
