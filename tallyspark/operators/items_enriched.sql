-- Distinct lines with product name, category, cost and margin.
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
    SELECT *, round_even(gross_profit / nullif(line_total, 0) * 100 * 100, 0) / 100 AS margin_pct FROM ie)
SELECT item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total, loaded_at, name, category, cost_price, cost_total, gross_profit, margin_pct FROM ie2
