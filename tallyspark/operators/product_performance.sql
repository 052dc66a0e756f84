-- Per catalogue product over completed orders.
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
SELECT product_id, name, category, units_sold, revenue, profit, orders, round_even(profit / nullif(revenue, 0) * 100 * 100, 0) / 100 AS margin_pct, round_even(units_sold / orders * 100, 0) / 100 AS avg_order_qty FROM (SELECT i.product_id, i.name, i.category, sum(i.quantity)::BIGINT AS units_sold, round_even(coalesce(sum(i.line_total), 0) * 100, 0) / 100 AS revenue, round_even(coalesce(sum(i.gross_profit), 0) * 100, 0) / 100 AS profit, count(DISTINCT i.order_id)::BIGINT AS orders FROM ie i WHERE i.order_id IN (SELECT order_id FROM cur WHERE status = 'Completed') AND i.product_id IN (SELECT product_id FROM products) GROUP BY i.product_id, i.name, i.category)
