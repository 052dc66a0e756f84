-- Rows per table and outcome of a quarantine load.
WITH shoppers_d AS (SELECT DISTINCT * FROM shoppers),
shoppers_n AS (SELECT *, CASE WHEN customer_id IS NULL OR name IS NULL OR email IS NULL THEN 'null_required' END AS o0 FROM shoppers_d),
shoppers_o AS (SELECT *, coalesce(o0, CASE WHEN customer_id > min(customer_id) FILTER (WHERE o0 IS NULL) OVER (PARTITION BY email) THEN 'duplicate_email' END) AS o FROM shoppers_n),
products_d AS (SELECT DISTINCT * FROM products),
products_o AS (SELECT *, CASE WHEN product_id IS NULL OR name IS NULL OR category IS NULL OR unit_price IS NULL OR cost_price IS NULL THEN 'null_required' END AS o FROM products_d),
shop_orders_d AS (SELECT DISTINCT * FROM shop_orders),
shop_orders_o AS (SELECT *, CASE WHEN loaded_at < max(loaded_at) OVER (PARTITION BY order_id) THEN 'superseded' WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL THEN 'null_required' END AS o FROM shop_orders_d),
order_items_d AS (SELECT DISTINCT * FROM order_items),
order_items_o AS (SELECT *, CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR line_total IS NULL THEN 'null_required' END AS o FROM order_items_d)
SELECT * FROM (
SELECT 'shoppers' AS table_name, coalesce(o, 'loaded') AS outcome, count(*)::BIGINT AS rows FROM shoppers_o GROUP BY 2
UNION ALL SELECT 'shoppers', 'repeat', ((SELECT count(*) FROM shoppers) - (SELECT count(*) FROM shoppers_d))::BIGINT
UNION ALL SELECT 'products' AS table_name, coalesce(o, 'loaded') AS outcome, count(*)::BIGINT AS rows FROM products_o GROUP BY 2
UNION ALL SELECT 'products', 'repeat', ((SELECT count(*) FROM products) - (SELECT count(*) FROM products_d))::BIGINT
UNION ALL SELECT 'shop_orders' AS table_name, coalesce(o, 'loaded') AS outcome, count(*)::BIGINT AS rows FROM shop_orders_o GROUP BY 2
UNION ALL SELECT 'shop_orders', 'repeat', ((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM shop_orders_d))::BIGINT
UNION ALL SELECT 'order_items' AS table_name, coalesce(o, 'loaded') AS outcome, count(*)::BIGINT AS rows FROM order_items_o GROUP BY 2
UNION ALL SELECT 'order_items', 'repeat', ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM order_items_d))::BIGINT)
WHERE rows > 0
