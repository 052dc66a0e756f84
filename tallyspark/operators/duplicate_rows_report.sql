-- Whole-row repeats and conflicting key versions per raw table.
SELECT 'shoppers' AS table_name,
       ((SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT *, count(*) AS n FROM shoppers GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_groups,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM shoppers) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'products' AS table_name,
       ((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT *, count(*) AS n FROM products GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_groups,
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'shop_orders' AS table_name,
       ((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_groups,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'order_items' AS table_name,
       ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT *, count(*) AS n FROM order_items GROUP BY ALL HAVING count(*) > 1))::BIGINT AS repeated_groups,
       (SELECT count(*) FROM (SELECT item_id FROM (SELECT DISTINCT * FROM order_items) WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
