-- Stand-in retail customers from customer, nation, region and orders.
SELECT c.c_custkey AS customer_id, c.c_name AS name, 'c' || c.c_custkey::VARCHAR || '@example.com' AS email,
       (18 + c.c_custkey % 53)::INTEGER AS age, ['M', 'F', 'Other'][c.c_custkey % 3 + 1] AS gender,
       r.r_name AS region, c.c_mktsegment AS acquisition_channel,
       coalesce((SELECT min(o.o_orderdate)::DATE FROM orders o WHERE o.o_custkey = c.c_custkey), DATE '1995-01-01') AS signup_date
FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
