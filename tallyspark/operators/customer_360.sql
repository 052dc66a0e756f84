-- One profile row per shopper with orders, spend and segment.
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
    FROM seg s LEFT JOIN shop c ON s.customer_id = c.customer_id),
per AS (
    SELECT customer_id, count(*) AS orders,
           count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
           count(*) FILTER (WHERE status = 'Returned') AS returned_orders,
           count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_orders,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM cur GROUP BY customer_id),
spend AS (
    SELECT o.customer_id, sum(l.line_total) AS s
    FROM cur o JOIN lines l ON o.order_id = l.order_id
    WHERE o.status = 'Completed' GROUP BY o.customer_id)
SELECT s.customer_id, s.name, s.email, s.region, s.acquisition_channel, s.signup_date,
       coalesce(p.orders, 0)::BIGINT AS orders, coalesce(p.completed_orders, 0)::BIGINT AS completed_orders,
       coalesce(p.returned_orders, 0)::BIGINT AS returned_orders,
       coalesce(p.cancelled_orders, 0)::BIGINT AS cancelled_orders,
       p.first_order_date, p.last_order_date,
       round_even(coalesce(sp.s, 0) * 100, 0) / 100 AS lifetime_revenue, cm.segment
FROM shop s LEFT JOIN per p ON s.customer_id = p.customer_id
LEFT JOIN spend sp ON s.customer_id = sp.customer_id
LEFT JOIN cm ON s.customer_id = cm.customer_id
