-- Rows and distinct rows per raw table.
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers))::BIGINT AS distinct_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products))::BIGINT AS distinct_rows
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))::BIGINT AS distinct_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))::BIGINT AS distinct_rows
