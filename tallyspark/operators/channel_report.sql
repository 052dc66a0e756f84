-- Shoppers and revenue per channel for the channel chart.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT acquisition_channel, customers, revenue FROM (SELECT c.acquisition_channel,
       count(DISTINCT c.customer_id)::BIGINT AS customers,
       count(DISTINCT o.order_id)::BIGINT AS orders,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue,
       round_even(sum(l.line_total) / nullif(count(DISTINCT c.customer_id), 0) * 100, 0) / 100
           AS revenue_per_customer
FROM shop c
LEFT JOIN cur o ON c.customer_id = o.customer_id AND o.status = 'Completed'
LEFT JOIN lines l ON o.order_id = l.order_id
GROUP BY c.acquisition_channel
)
