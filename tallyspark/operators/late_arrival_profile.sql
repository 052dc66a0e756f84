-- Order rows by days between order date and landing.
SELECT date_diff('day', order_date, loaded_at::DATE)::INTEGER AS lateness_days, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE loaded_at > first_loaded)::BIGINT AS corrections
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY order_id) AS first_loaded FROM (SELECT DISTINCT * FROM shop_orders))
GROUP BY 1
