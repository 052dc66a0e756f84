-- Current orders: each order's row with the latest loaded_at.
SELECT order_id, customer_id, order_date, status, payment_method, discount_pct, loaded_at
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, loaded_at DESC)
