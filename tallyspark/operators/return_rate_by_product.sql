-- Completed and returned units per product and the return rate.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT product_id, name, category, completed_units, returned_units, round_even(returned_units / nullif(completed_units + returned_units, 0) * 100 * 100, 0) / 100 AS return_rate_pct FROM (SELECT p.product_id, p.name, p.category, coalesce(sum(l.quantity) FILTER (WHERE o.status = 'Completed'), 0)::BIGINT AS completed_units, coalesce(sum(l.quantity) FILTER (WHERE o.status = 'Returned'), 0)::BIGINT AS returned_units FROM lines l JOIN cur o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id WHERE o.status IN ('Completed', 'Returned') GROUP BY 1, 2, 3)
