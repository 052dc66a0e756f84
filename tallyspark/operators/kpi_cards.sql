-- The six headline figures as display text.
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
oe AS (
    SELECT o.*, ot.order_revenue, ot.order_cost, ot.order_profit, ot.n_items, ot.n_line_items,
           c.region, c.acquisition_channel, c.signup_date,
           year(o.order_date)::INTEGER AS year, month(o.order_date)::INTEGER AS month,
           strftime(o.order_date, '%Y-%m') AS year_month,
           date_diff('day', c.signup_date, o.order_date)::INTEGER AS days_since_signup,
           CASE WHEN o.status = 'Completed' THEN 1 ELSE 0 END AS is_completed
    FROM cur o LEFT JOIN ot ON o.order_id = ot.order_id
    LEFT JOIN shop c ON o.customer_id = c.customer_id),
mr0 AS (
    SELECT year_month,
           round_even(coalesce(sum(order_revenue), 0) * 100, 0) / 100 AS revenue,
           round_even(coalesce(sum(order_profit), 0) * 100, 0) / 100 AS profit,
           count(*)::BIGINT AS orders,
           count(DISTINCT customer_id)::BIGINT AS unique_customers,
           round_even(avg(order_revenue) * 100, 0) / 100 AS avg_order_value
    FROM oe WHERE is_completed = 1 GROUP BY year_month),
mr AS (
    SELECT *, round_even(profit / nullif(revenue, 0) * 100 * 100, 0) / 100 AS profit_margin_pct,
           round_even((revenue / nullif(lag(revenue) OVER (ORDER BY year_month), 0) - 1) * 100 * 100, 0) / 100
               AS revenue_mom_pct
    FROM mr0),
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
kpi AS (
    SELECT coalesce(sum(revenue), 0)::DOUBLE AS total_revenue, coalesce(sum(profit), 0)::DOUBLE AS total_profit,
           coalesce(sum(orders), 0)::BIGINT AS total_orders,
           coalesce(sum(profit) / nullif(sum(revenue), 0) * 100, 0)::DOUBLE AS margin_pct,
           (SELECT count(*) FROM rb)::BIGINT AS customers, avg(avg_order_value)::DOUBLE AS avg_order_value
    FROM mr)
SELECT position, label, value FROM (
    SELECT 1 AS position, 'Total Revenue' AS label, '$' || format('{:,}', round_even(total_revenue, 0)::BIGINT) AS value FROM kpi
    UNION ALL SELECT 2, 'Total Profit', '$' || format('{:,}', round_even(total_profit, 0)::BIGINT) FROM kpi
    UNION ALL SELECT 3, 'Gross Margin', format('{:,.1f}', round_even(margin_pct, 1)) || '%' FROM kpi
    UNION ALL SELECT 4, 'Total Orders', format('{:,}', total_orders) FROM kpi
    UNION ALL SELECT 5, 'Unique Customers', format('{:,}', customers) FROM kpi
    UNION ALL SELECT 6, 'Avg Order Value', '$' || format('{:,.2f}', round_even(avg_order_value, 2)) FROM kpi)
