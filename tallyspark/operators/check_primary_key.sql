-- How far each raw table's first column is from a primary key.
SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS rows,
       count(DISTINCT customer_id)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
       (count(*) - count(DISTINCT customer_id))::BIGINT AS violations
FROM shoppers
UNION ALL
SELECT 'products', 'product_id', count(*), count(DISTINCT product_id),
       count(*) FILTER (WHERE product_id IS NULL),
       (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       count(*) - count(DISTINCT product_id)
FROM products
UNION ALL
SELECT 'shop_orders', 'order_id', count(*), count(DISTINCT order_id),
       count(*) FILTER (WHERE order_id IS NULL),
       (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       count(*) - count(DISTINCT order_id)
FROM shop_orders
UNION ALL
SELECT 'order_items', 'item_id', count(*), count(DISTINCT item_id),
       count(*) FILTER (WHERE item_id IS NULL),
       (SELECT count(*) FROM (SELECT item_id FROM order_items WHERE item_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
       count(*) - count(DISTINCT item_id)
FROM order_items
