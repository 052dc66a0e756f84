-- Cohort buyers by months since signup as a percentage of month 0.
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
aged AS (SELECT cohort_month, ((substr(order_month, 1, 4)::INTEGER * 12 + substr(order_month, 6, 2)::INTEGER) - (substr(cohort_month, 1, 4)::INTEGER * 12 + substr(cohort_month, 6, 2)::INTEGER))::INTEGER AS months_since_signup, customers FROM ret)
SELECT a.cohort_month, a.months_since_signup, round_even(a.customers / b.customers * 100 * 10, 0) / 10 AS retention_pct FROM aged a LEFT JOIN aged b ON a.cohort_month = b.cohort_month AND b.months_since_signup = 0 WHERE a.months_since_signup BETWEEN 0 AND 6
