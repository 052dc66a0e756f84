-- Row count of each raw table as stored.
SELECT 'shoppers' AS table_name, count(*) AS rows FROM shoppers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
