-- Child rows naming no parent, per declared reference.
SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'shoppers' AS parent_table,
       count(*)::BIGINT AS violations, count(DISTINCT customer_id)::BIGINT AS missing_keys
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'order_id', 'shop_orders', count(*), count(DISTINCT order_id)
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items', 'product_id', 'products', count(*), count(DISTINCT product_id)
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
