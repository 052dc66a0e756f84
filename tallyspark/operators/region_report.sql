-- Completed revenue by region for the regional chart.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT region, revenue FROM (SELECT c.region,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue,
       count(DISTINCT o.order_id)::BIGINT AS orders,
       count(DISTINCT o.customer_id)::BIGINT AS customers
FROM cur o
JOIN shop c ON o.customer_id = c.customer_id
JOIN lines l ON o.order_id = l.order_id
WHERE o.status = 'Completed'
GROUP BY c.region
)
