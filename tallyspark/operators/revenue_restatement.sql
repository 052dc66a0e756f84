-- Completed orders and revenue per order month as known at each month start.
WITH dates AS (
    SELECT DISTINCT (date_trunc('month', loaded_at) + INTERVAL 1 MONTH)::DATE AS known_at
    FROM (SELECT loaded_at FROM shop_orders UNION ALL SELECT loaded_at FROM order_items)
    WHERE loaded_at IS NOT NULL),
orders_then AS (
    SELECT d.known_at, o.order_id, arg_max(o.order_date, o.loaded_at) AS order_date,
           max_by(coalesce(o.status, ''), o.loaded_at) AS status
    FROM dates d JOIN shop_orders o ON o.loaded_at < d.known_at
    GROUP BY d.known_at, o.order_id),
lines AS (
    SELECT order_id, loaded_at, round(line_total * 100)::BIGINT AS cents
    FROM (SELECT DISTINCT * FROM order_items)),
sums AS (
    SELECT d.known_at, l.order_id, sum(l.cents) AS cents
    FROM dates d JOIN lines l ON l.loaded_at < d.known_at
    GROUP BY d.known_at, l.order_id)
SELECT o.known_at, strftime(o.order_date, '%Y-%m') AS year_month, count(*)::BIGINT AS orders,
       coalesce(sum(s.cents), 0)::DOUBLE / 100 AS revenue
FROM orders_then o LEFT JOIN sums s ON s.known_at = o.known_at AND s.order_id = o.order_id
WHERE o.status = 'Completed'
GROUP BY 1, 2
