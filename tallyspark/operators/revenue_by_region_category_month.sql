-- Completed sales by month, buyer region and category.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.region, p.category, round_even(sum(l.line_total) * 100, 0) / 100 AS revenue, sum(l.quantity)::BIGINT AS units_sold, count(DISTINCT o.order_id)::BIGINT AS orders, count(DISTINCT o.customer_id)::BIGINT AS customers FROM lines l JOIN cur o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id JOIN shop c ON o.customer_id = c.customer_id WHERE o.status = 'Completed' GROUP BY 1, 2, 3
