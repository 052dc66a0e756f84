-- Lines and value per order status as stored.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT o.status,
       count(*)::BIGINT AS orders,
       round_even(sum(l.line_total) * 100, 0) / 100 AS gross_value
FROM cur o
JOIN lines l ON o.order_id = l.order_id
GROUP BY o.status
