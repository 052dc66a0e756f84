-- Buyers ranked by order count, ties by customer id.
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
    GROUP BY d.customer_id)
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id)::BIGINT AS frequency_rank FROM rb
