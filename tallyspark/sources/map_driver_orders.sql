-- Stand-in retail orders with status, payment method and discount.
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate::DATE AS order_date,
       CASE o_orderstatus WHEN 'F' THEN 'Completed' WHEN 'P' THEN 'Returned' WHEN 'O' THEN 'Cancelled' END AS status,
       CASE substr(o_orderpriority, 1, 1) WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'Debit Card' WHEN '3' THEN 'PayPal'
            WHEN '4' THEN 'Apple Pay' WHEN '5' THEN 'Bank Transfer' END AS payment_method,
       [0, 0, 0, 5, 10, 15, 20][o_orderkey % 7 + 1]::INTEGER AS discount_pct
FROM orders
