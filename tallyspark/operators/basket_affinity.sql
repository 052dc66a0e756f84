-- Category pairs held together by completed orders, with lift over chance.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS rn
        FROM shop_orders)
    WHERE rn = 1),
held AS (
    SELECT DISTINCT o.order_id, p.category
    FROM cur o JOIN order_items i ON i.order_id = o.order_id JOIN products p ON p.product_id = i.product_id
    WHERE o.status = 'Completed'),
single AS (SELECT category, count(*) AS orders FROM held GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY 1, 2),
total AS (SELECT count(DISTINCT order_id) AS n FROM held)
SELECT category_a, category_b, pairs.orders, a.orders AS orders_a, b.orders AS orders_b,
       pairs.orders * n / (a.orders * b.orders) AS lift, pairs.orders * n > a.orders * b.orders AS above_chance
FROM pairs, single a, single b, total
WHERE a.category = category_a AND b.category = category_b
