-- Share of buyers per channel who have not bought again by each day after the first order.
WITH cur AS (
    SELECT customer_id, order_date
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM shop_orders)
    WHERE rn = 1 AND status = 'Completed'),
bought AS (SELECT * FROM cur WHERE customer_id IS NOT NULL AND order_date < DATE '2026-01-01'),
starts AS (SELECT customer_id, min(order_date) AS start FROM bought GROUP BY customer_id),
buyers AS (
    SELECT s.customer_id, s.start, min(b.order_date) - s.start AS gap, any_value(c.acquisition_channel) AS acquisition_channel
    FROM starts s LEFT JOIN bought b ON b.customer_id = s.customer_id AND b.order_date > s.start
    LEFT JOIN (SELECT DISTINCT customer_id, acquisition_channel FROM shoppers) c ON c.customer_id = s.customer_id
    GROUP BY s.customer_id, s.start),
events AS (SELECT acquisition_channel, gap, count(*) AS returned FROM buyers WHERE gap IS NOT NULL GROUP BY 1, 2),
risk AS (
    SELECT e.acquisition_channel, e.gap, e.returned, count(*) AS at_risk
    FROM events e JOIN buyers b ON b.acquisition_channel IS NOT DISTINCT FROM e.acquisition_channel
     AND (b.gap IS NULL OR b.gap >= e.gap) AND b.start + e.gap::INTEGER < DATE '2026-01-01'
    GROUP BY 1, 2, 3)
SELECT r.acquisition_channel, r.gap::INTEGER AS days_to_return, r.at_risk::BIGINT AS at_risk, r.returned::BIGINT AS returned,
       product(1 - q.returned / q.at_risk) AS share_not_returned
FROM risk r JOIN risk q ON q.acquisition_channel IS NOT DISTINCT FROM r.acquisition_channel AND q.gap <= r.gap
GROUP BY ALL
