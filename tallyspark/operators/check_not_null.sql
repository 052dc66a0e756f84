-- NULL counts of the fourteen required columns.
SELECT 'shoppers' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS nulls FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS nulls FROM shoppers
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL)::BIGINT AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost_price' AS column_name, count(*) FILTER (WHERE cost_price IS NULL)::BIGINT AS nulls FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL)::BIGINT AS nulls FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'line_total' AS column_name, count(*) FILTER (WHERE line_total IS NULL)::BIGINT AS nulls FROM order_items
