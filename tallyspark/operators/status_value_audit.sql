-- Current orders per exact status text, flagging canonical spellings.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
shop AS (SELECT DISTINCT * FROM shoppers)
SELECT status, count(*)::BIGINT AS orders, coalesce(status IN ('Completed', 'Returned', 'Cancelled'), false) AS canonical FROM cur GROUP BY status
