-- The fifteen products with most completed revenue, ties to the smaller product_id.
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
