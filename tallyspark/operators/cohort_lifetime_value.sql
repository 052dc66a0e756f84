-- Cumulative completed revenue per signed-up shopper by cohort and months since signup (as_of 2026-01-01).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers),
people AS (SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month FROM shop WHERE signup_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM people GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(0, 24311 - (substr(cohort_month, 1, 4)::INTEGER * 12 + substr(cohort_month, 6, 2)::INTEGER - 1))) AS k
    FROM sizes WHERE 24311 - (substr(cohort_month, 1, 4)::INTEGER * 12 + substr(cohort_month, 6, 2)::INTEGER - 1) >= 0),
rev AS (
    SELECT p.cohort_month,
           (year(o.order_date) * 12 + month(o.order_date) - 1) - (substr(p.cohort_month, 1, 4)::INTEGER * 12 + substr(p.cohort_month, 6, 2)::INTEGER - 1) AS k,
           sum(l.line_total) AS s
    FROM cur o JOIN lines l ON o.order_id = l.order_id JOIN people p ON o.customer_id = p.customer_id
    WHERE o.status = 'Completed' GROUP BY 1, 2),
cum AS (
    SELECT g.cohort_month, g.k, g.cohort_size,
           round_even(coalesce(sum(r.s), 0) * 100, 0) / 100 AS cumulative_revenue
    FROM grid g LEFT JOIN rev r ON r.cohort_month = g.cohort_month AND r.k BETWEEN 0 AND g.k
    GROUP BY g.cohort_month, g.k, g.cohort_size)
SELECT cohort_month, k::INTEGER AS months_since_signup, cohort_size::BIGINT AS cohort_size, cumulative_revenue,
       round_even(cumulative_revenue / cohort_size * 100, 0) / 100 AS revenue_per_customer
FROM cum
