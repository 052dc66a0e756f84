-- Distinct lines by whole hours between their order's first landing and their own.
WITH landed AS (SELECT order_id, min(loaded_at) AS landed_at FROM shop_orders GROUP BY order_id),
lines AS (SELECT DISTINCT * FROM order_items),
per_hour AS (
    SELECT floor((epoch_us(l.loaded_at) - epoch_us(o.landed_at)) / 3600000000)::BIGINT AS delay_hours,
           count(*)::BIGINT AS lines
    FROM lines l LEFT JOIN landed o ON l.order_id = o.order_id
    GROUP BY 1)
SELECT delay_hours, lines,
       CASE WHEN delay_hours IS NOT NULL
            THEN sum(lines) OVER (PARTITION BY delay_hours IS NULL ORDER BY delay_hours)
                 / sum(lines) OVER (PARTITION BY delay_hours IS NULL) * 100 END AS pct_within
FROM per_hour
