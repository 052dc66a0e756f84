-- Category revenue and profit with margin to one decimal.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT * , round_even(profit / nullif(revenue, 0) * 100 * 10, 0) / 10 AS margin_pct FROM (SELECT p.category,
       round_even(sum(l.line_total) * 100, 0) / 100 AS revenue,
       round_even(sum(l.line_total - l.quantity * p.cost_price) * 100, 0) / 100 AS profit,
       sum(l.quantity)::BIGINT AS units_sold,
       count(DISTINCT l.order_id)::BIGINT AS orders
FROM lines l
JOIN cur o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
WHERE o.status = 'Completed'
GROUP BY p.category
)
