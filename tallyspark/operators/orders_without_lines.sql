-- Completed orders and those without lines, by month.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT strftime(order_date, '%Y-%m') AS year_month, count(*)::BIGINT AS completed_orders, count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_items))::BIGINT AS orders_without_lines FROM cur WHERE status = 'Completed' GROUP BY 1
