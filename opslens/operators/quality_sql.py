"""SQL statements of the input-quality checks."""

VALIDATE_ORDERS_SQL = """
SELECT order_id, lower(trim(status)) AS status,
       CASE WHEN starts_with(lower(trim(region)), 'drill_') THEN substr(lower(trim(region)), 7)
            ELSE lower(trim(region)) END AS region,
       list_filter([CASE WHEN status IS NULL THEN 'status_missing' END,
                    CASE WHEN status IS NOT NULL AND lower(trim(status)) NOT IN
                         ('pending', 'paid', 'shipped', 'done', 'cancelled', 'processing', 'review')
                         THEN 'status_unknown' END,
                    CASE WHEN amount IS NULL THEN 'amount_missing' END,
                    CASE WHEN amount < 0 THEN 'amount_negative' END,
                    CASE WHEN region IS NULL THEN 'region_missing' END,
                    CASE WHEN updated_at < created_at THEN 'updated_before_created' END], lambda x: x IS NOT NULL) AS reasons
FROM tenant_orders
"""

VALIDATE_ORDER_LINES_SQL = """
SELECT item_id, 'orphan' AS reason FROM order_lines l
 WHERE NOT EXISTS (SELECT 1 FROM tenant_orders o WHERE o.order_id = l.order_id)
UNION ALL SELECT item_id, 'qty_missing' FROM order_lines WHERE qty IS NULL
UNION ALL SELECT item_id, 'qty_not_positive' FROM order_lines WHERE qty <= 0
UNION ALL SELECT item_id, 'price_missing' FROM order_lines WHERE price IS NULL
UNION ALL SELECT item_id, 'price_negative' FROM order_lines WHERE price < 0
"""
