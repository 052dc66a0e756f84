-- Shoppers whose emails match ignoring case and surrounding spaces.
SELECT lower(trim(email, ' ')) AS normalized_email, count(DISTINCT customer_id)::BIGINT AS customers,
       min(customer_id) AS first_customer_id
FROM shoppers WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
