-- Current orders per exact status text.
SELECT status, count(*)::BIGINT AS orders
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, loaded_at DESC)
GROUP BY status
