-- Every ingest check with its violations and whether the table was replaced.
WITH checks AS (
    SELECT 'shoppers' AS table_name, 'primary_key' AS check_name, 'customer_id' AS column_name, (count(*) - count(DISTINCT customer_id))::BIGINT AS violations FROM shoppers
    UNION ALL SELECT 'products' AS table_name, 'primary_key' AS check_name, 'product_id' AS column_name, (count(*) - count(DISTINCT product_id))::BIGINT AS violations FROM products
    UNION ALL SELECT 'shop_orders' AS table_name, 'primary_key' AS check_name, 'order_id' AS column_name, (count(*) - count(DISTINCT order_id))::BIGINT AS violations FROM shop_orders
    UNION ALL SELECT 'order_items' AS table_name, 'primary_key' AS check_name, 'item_id' AS column_name, (count(*) - count(DISTINCT item_id))::BIGINT AS violations FROM order_items
    UNION ALL SELECT 'shoppers', 'unique', 'email', (count(email) - count(DISTINCT email))::BIGINT FROM shoppers
    UNION ALL SELECT 'shoppers', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL)::BIGINT FROM shoppers
    UNION ALL SELECT 'shoppers', 'not_null', 'email', count(*) FILTER (WHERE email IS NULL)::BIGINT FROM shoppers
    UNION ALL SELECT 'products', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL)::BIGINT FROM products
    UNION ALL SELECT 'products', 'not_null', 'category', count(*) FILTER (WHERE category IS NULL)::BIGINT FROM products
    UNION ALL SELECT 'products', 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL)::BIGINT FROM products
    UNION ALL SELECT 'products', 'not_null', 'cost_price', count(*) FILTER (WHERE cost_price IS NULL)::BIGINT FROM products
    UNION ALL SELECT 'shop_orders', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL)::BIGINT FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'not_null', 'order_date', count(*) FILTER (WHERE order_date IS NULL)::BIGINT FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'not_null', 'status', count(*) FILTER (WHERE status IS NULL)::BIGINT FROM shop_orders
    UNION ALL SELECT 'order_items', 'not_null', 'order_id', count(*) FILTER (WHERE order_id IS NULL)::BIGINT FROM order_items
    UNION ALL SELECT 'order_items', 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL)::BIGINT FROM order_items
    UNION ALL SELECT 'order_items', 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL)::BIGINT FROM order_items
    UNION ALL SELECT 'order_items', 'not_null', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL)::BIGINT FROM order_items
    UNION ALL SELECT 'order_items', 'not_null', 'line_total', count(*) FILTER (WHERE line_total IS NULL)::BIGINT FROM order_items
    UNION ALL SELECT 'shop_orders', 'foreign_key', 'customer_id', count(*)::BIGINT FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'order_items', 'foreign_key', 'order_id', count(*)::BIGINT FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'order_items', 'foreign_key', 'product_id', count(*)::BIGINT FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
SELECT c.table_name, c.check_name, c.column_name, c.violations,
       (SELECT sum(b.violations) = 0 FROM checks b WHERE b.table_name = c.table_name AND b.check_name <> 'foreign_key') AS replaced
FROM checks c
