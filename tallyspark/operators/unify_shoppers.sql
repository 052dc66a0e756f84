-- Shopper records with one email address as one person, with completed orders and revenue.
WITH shop AS (
    SELECT DISTINCT *, nullif(lower(trim(email, ' ')), '') AS address FROM shoppers),
persons AS (
    SELECT *, CASE WHEN address IS NULL THEN customer_id
                   ELSE min(customer_id) OVER (PARTITION BY address) END AS person_id FROM shop),
cur AS (
    SELECT order_id, customer_id
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn FROM shop_orders)
    WHERE rn = 1 AND status = 'Completed'),
lines AS (
    SELECT order_id, sum(round(line_total * 100)::BIGINT) AS cents
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
bought AS (
    SELECT p.person_id, count(*) AS orders, sum(l.cents) AS cents
    FROM cur o JOIN (SELECT DISTINCT customer_id, person_id FROM persons) p ON p.customer_id = o.customer_id
    LEFT JOIN lines l ON l.order_id = o.order_id GROUP BY p.person_id)
SELECT p.person_id, count(DISTINCT p.customer_id)::BIGINT AS shoppers, arg_min(p.name, p.customer_id) AS name,
       arg_min(p.region, p.customer_id) AS region, arg_min(p.acquisition_channel, p.customer_id) AS acquisition_channel,
       min(p.signup_date) AS signup_date, coalesce(any_value(b.orders), 0)::BIGINT AS completed_orders,
       coalesce(any_value(b.cents), 0)::DOUBLE / 100 AS revenue
FROM persons p LEFT JOIN bought b ON b.person_id = p.person_id
GROUP BY p.person_id
