-- Completed orders by number of distinct lines, with share, mean units and mean value.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM order_items),
per_order AS (SELECT order_id, count(*) AS n_lines, sum(quantity) AS units, sum(line_total) AS value
              FROM lines GROUP BY order_id),
baskets AS (
    SELECT coalesce(p.n_lines, 0)::BIGINT AS lines, coalesce(p.units, 0) AS units, coalesce(p.value, 0) AS value
    FROM cur o LEFT JOIN per_order p ON o.order_id = p.order_id
    WHERE o.status = 'Completed'),
agg AS (SELECT lines, count(*)::BIGINT AS orders, round_even(avg(units) * 100, 0) / 100 AS avg_units,
               round_even(avg(value) * 100, 0) / 100 AS avg_order_value
        FROM baskets GROUP BY lines)
SELECT lines, orders, round_even(orders / sum(orders) OVER () * 100 * 10, 0) / 10 AS share_pct,
       avg_units, avg_order_value
FROM agg
