-- Row counts of the eight analytics results (as_of 2026-01-01).
SELECT 'top_products_by_revenue' AS query_name, (SELECT count(*) FROM (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT product, category, revenue, units_sold, orders FROM (
    SELECT p.product_id, p.name AS product, p.category,
           sum(l.line_total) AS revenue,
           sum(l.quantity)::BIGINT AS units_sold,
           count(DISTINCT l.order_id)::BIGINT AS orders
    FROM lines l
    JOIN cur o ON l.order_id = o.order_id
    JOIN products p ON l.product_id = p.product_id
    WHERE o.status = 'Completed'
    GROUP BY p.product_id, p.name, p.category
    ORDER BY revenue DESC NULLS LAST, p.product_id
    LIMIT 15)
ORDER BY revenue DESC NULLS LAST, product_id
))::BIGINT AS rows
UNION ALL
SELECT 'revenue_by_category' AS query_name, (SELECT count(*) FROM (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT p.category,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue,
       round_even(sum(l.line_total - l.quantity * p.cost_price) * 100, 0) / 100 AS profit,
       sum(l.quantity)::BIGINT AS units_sold,
       count(DISTINCT l.order_id)::BIGINT AS orders
FROM lines l
JOIN cur o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
WHERE o.status = 'Completed'
GROUP BY p.category
))::BIGINT AS rows
UNION ALL
SELECT 'revenue_by_region' AS query_name, (SELECT count(*) FROM (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT c.region,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue,
       count(DISTINCT o.order_id)::BIGINT AS orders,
       count(DISTINCT o.customer_id)::BIGINT AS customers
FROM cur o
JOIN shop c ON o.customer_id = c.customer_id
JOIN lines l ON o.order_id = l.order_id
WHERE o.status = 'Completed'
GROUP BY c.region
))::BIGINT AS rows
UNION ALL
SELECT 'customer_segment_distribution' AS query_name, (SELECT count(*) FROM (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers),
ie AS (
    SELECT l.*, p.name, p.category, p.cost_price,
           round_even(p.cost_price * l.quantity * 100, 0) / 100 AS cost_total,
           round_even((l.line_total - round_even(p.cost_price * l.quantity * 100, 0) / 100) * 100, 0) / 100
               AS gross_profit
    FROM lines l LEFT JOIN products p ON l.product_id = p.product_id),
ie2 AS (
    SELECT *, round_even(gross_profit / nullif(line_total, 0) * 100 * 100, 0) / 100 AS margin_pct FROM ie),
ot AS (
    SELECT order_id,
           round_even(coalesce(sum(line_total), 0) * 100, 0) / 100 AS order_revenue,
           round_even(coalesce(sum(cost_total), 0) * 100, 0) / 100 AS order_cost,
           round_even(coalesce(sum(gross_profit), 0) * 100, 0) / 100 AS order_profit,
           sum(quantity)::BIGINT AS n_items,
           count(*)::BIGINT AS n_line_items
    FROM ie2 GROUP BY order_id),
done AS (SELECT * FROM cur WHERE status = 'Completed'),
rb AS (
    SELECT d.customer_id, max(d.order_date) AS last_order_date, count(*)::BIGINT AS frequency,
           round_even(coalesce(sum(ot.order_revenue), 0) * 100, 0) / 100 AS monetary,
           date_diff('day', max(d.order_date), (SELECT max(order_date) FROM done))::INTEGER AS recency_days
    FROM done d LEFT JOIN ot ON d.order_id = ot.order_id
    WHERE d.customer_id IS NOT NULL
    GROUP BY d.customer_id),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days) - 1 AS rl,
           row_number() OVER (ORDER BY frequency, customer_id) - 1 AS fl,
           rank() OVER (ORDER BY monetary) - 1 AS ml
    FROM rb),
sc AS (
    SELECT *,
           (6 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * rl + n - 2) // (n - 1)) END)::INTEGER AS r_score,
           (CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * fl + n - 2) // (n - 1)) END)::INTEGER AS f_score,
           (CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * ml + n - 2) // (n - 1)) END)::INTEGER AS m_score
    FROM ranked),
seg AS (
    SELECT *, (r_score + f_score + m_score)::INTEGER AS rfm_score,
           CASE WHEN r_score + f_score + m_score >= 12 THEN 'Champions'
                WHEN r_score + f_score + m_score >= 9 THEN 'Loyal'
                WHEN r_score + f_score + m_score >= 6 THEN 'Potential'
                WHEN r_score <= 2 THEN 'At-Risk'
                ELSE 'Dormant' END AS segment
    FROM sc),
cm AS (
    SELECT s.customer_id, s.last_order_date, s.frequency, s.monetary, s.recency_days,
           s.r_score, s.f_score, s.m_score, s.rfm_score, s.segment,
           c.name, c.region, c.acquisition_channel, c.age, c.gender
    FROM seg s LEFT JOIN shop c ON s.customer_id = c.customer_id)
SELECT segment, count(*)::BIGINT AS customers, round_even(avg(monetary) * 100, 0) / 100 AS avg_spend, round_even(avg(frequency) * 100, 0) / 100 AS avg_orders, round_even(avg(recency_days) * 100, 0) / 100 AS avg_recency_days FROM cm GROUP BY segment
))::BIGINT AS rows
UNION ALL
SELECT 'acquisition_channel_performance' AS query_name, (SELECT count(*) FROM (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT c.acquisition_channel,
       count(DISTINCT c.customer_id)::BIGINT AS customers,
       count(DISTINCT o.order_id)::BIGINT AS orders,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue,
       round_even(sum(l.line_total) / nullif(count(DISTINCT c.customer_id), 0) * 100, 0) / 100
           AS revenue_per_customer
FROM shop c
LEFT JOIN cur o ON c.customer_id = o.customer_id AND o.status = 'Completed'
LEFT JOIN lines l ON o.order_id = l.order_id
GROUP BY c.acquisition_channel
))::BIGINT AS rows
UNION ALL
SELECT 'payment_method_share' AS query_name, (SELECT count(*) FROM (
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT o.payment_method,
       count(*)::BIGINT AS orders,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue
FROM cur o
JOIN lines l ON o.order_id = l.order_id
WHERE o.status = 'Completed'
GROUP BY o.payment_method
))::BIGINT AS rows
UNION ALL
SELECT 'monthly_cohort_retention' AS query_name, (SELECT count(*) FROM (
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
))::BIGINT AS rows
UNION ALL
SELECT 'order_status_breakdown' AS query_name, (SELECT count(*) FROM (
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
))::BIGINT AS rows
