-- Completed distinct orders and revenue per payment method.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT o.payment_method,
       count(DISTINCT o.order_id)::BIGINT AS orders,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue
FROM cur o
JOIN lines l ON o.order_id = l.order_id
WHERE o.status = 'Completed'
GROUP BY o.payment_method
