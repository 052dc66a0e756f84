-- Cohort buyers as a percentage of the first calendar month shown, first seven months.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers),
ret AS (
    SELECT strftime(c.signup_date, '%Y-%m') AS cohort_month,
           strftime(o.order_date, '%Y-%m') AS order_month,
           count(DISTINCT o.customer_id)::BIGINT AS customers
    FROM shop c JOIN cur o ON c.customer_id = o.customer_id
    WHERE o.status = 'Completed' AND c.signup_date >= DATE '2024-07-01'
    GROUP BY 1, 2),
months AS (SELECT order_month, dense_rank() OVER (ORDER BY order_month) AS m FROM (SELECT DISTINCT order_month FROM ret)),
base AS (SELECT r.cohort_month, r.customers FROM ret r JOIN months m ON r.order_month = m.order_month WHERE m.m = 1)
SELECT r.cohort_month, r.order_month, round_even(r.customers / b.customers * 100 * 10, 0) / 10 AS retention_pct FROM ret r JOIN months m ON r.order_month = m.order_month LEFT JOIN base b ON r.cohort_month = b.cohort_month WHERE m.m <= 7
