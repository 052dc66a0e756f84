-- Buyers by their RFM segment at 2025-07-01 and at 2026-01-01.
WITH cur AS (
    SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, loaded_at DESC),
dates AS (SELECT unnest([DATE '2025-07-01', DATE '2026-01-01']) AS day),
done AS (SELECT day, cur.* FROM cur, dates WHERE status = 'Completed' AND order_date < day),
spend AS (
    SELECT order_id, sum(round_even(line_total * 100, 0)::BIGINT) AS cents
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
buyers AS (
    SELECT day, customer_id, count(*) AS frequency, coalesce(sum(cents), 0) AS monetary,
           (SELECT max(order_date) FROM done d WHERE d.day = done.day) - max(order_date) AS recency
    FROM done LEFT JOIN spend USING (order_id)
    WHERE customer_id IS NOT NULL
    GROUP BY day, customer_id),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY day) AS n,
           rank() OVER (PARTITION BY day ORDER BY recency) - 1 AS rl,
           row_number() OVER (PARTITION BY day ORDER BY frequency, customer_id) - 1 AS fl,
           rank() OVER (PARTITION BY day ORDER BY monetary) - 1 AS ml
    FROM buyers),
scores AS (
    SELECT day, customer_id,
           6 - greatest(1, (5 * rl + n - 2) // greatest(n - 1, 1)) AS r,
           greatest(1, (5 * fl + n - 2) // greatest(n - 1, 1)) AS f,
           greatest(1, (5 * ml + n - 2) // greatest(n - 1, 1)) AS m
    FROM ranked),
segments AS (
    SELECT day, customer_id,
           CASE WHEN r + f + m >= 12 THEN 'Champions' WHEN r + f + m >= 9 THEN 'Loyal'
                WHEN r + f + m >= 6 THEN 'Potential' WHEN r <= 2 THEN 'At-Risk' ELSE 'Dormant' END AS segment
    FROM scores)
SELECT b.segment AS from_segment, a.segment AS to_segment, count(*)::BIGINT AS customers
FROM segments a LEFT JOIN segments b ON b.customer_id = a.customer_id AND b.day = DATE '2025-07-01'
WHERE a.day = DATE '2026-01-01'
GROUP BY 1, 2
