-- Average order value of the last 24 months present.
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
    FROM mr0)
SELECT strptime(year_month || '-01', '%Y-%m-%d')::DATE AS period, avg_order_value FROM (SELECT * FROM mr ORDER BY year_month DESC LIMIT 24)
