-- Current orders among rows with customer_id, order_date and status present.
SELECT order_id, customer_id, order_date, status, payment_method, discount_pct, loaded_at
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND status IS NOT NULL
      ORDER BY order_id, loaded_at DESC)
