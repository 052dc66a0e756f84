-- Orders without a line by 72 hours after they landed, once a later day has arrived.
WITH landed AS (
    SELECT order_id, min(loaded_at) AS landed_at FROM shop_orders GROUP BY order_id
), first_lines AS (
    SELECT order_id, min(loaded_at) AS line_at FROM order_items GROUP BY order_id
), latest AS (
    SELECT max(loaded_at)::DATE AS day
    FROM (SELECT loaded_at FROM shop_orders UNION ALL SELECT loaded_at FROM order_items)
)
SELECT order_id, landed_at, landed_at + INTERVAL 72 HOUR AS due_at
FROM landed LEFT JOIN first_lines USING (order_id), latest
WHERE (line_at IS NULL OR line_at > landed_at + INTERVAL 72 HOUR)
  AND (landed_at + INTERVAL 72 HOUR)::DATE < latest.day
