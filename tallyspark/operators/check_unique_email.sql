-- Shopper emails held by more than one row, as exact text.
SELECT email, count(*)::BIGINT AS rows, count(DISTINCT customer_id)::BIGINT AS customers
FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
