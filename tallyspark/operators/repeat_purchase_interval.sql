-- Per buyer: completed orders and the mean, shortest and longest gap between consecutive ones.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
gaps AS (
    SELECT customer_id,
           date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id), order_date) AS gap
    FROM cur WHERE status = 'Completed' AND customer_id IS NOT NULL)
SELECT customer_id, count(*)::BIGINT AS completed_orders,
       round_even(avg(gap) * 100, 0) / 100 AS mean_gap_days,
       min(gap)::INTEGER AS min_gap_days, max(gap)::INTEGER AS max_gap_days
FROM gaps GROUP BY customer_id
