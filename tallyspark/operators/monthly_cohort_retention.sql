-- Distinct buyers by signup month and completed-order month, cohorts from 2024-07 (as_of 2026-01-01).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month,
       strftime(o.order_date, '%Y-%m') AS order_month,
       count(DISTINCT o.customer_id)::BIGINT AS customers
FROM shop c
JOIN cur o ON c.customer_id = o.customer_id
WHERE o.status = 'Completed'
  AND c.signup_date >= DATE '2024-07-01'
GROUP BY 1, 2
