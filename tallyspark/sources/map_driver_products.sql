-- Stand-in retail products with a derived cost price.
SELECT p_partkey AS product_id, p_name AS name, p_type AS category, p_retailprice AS unit_price,
       ((round(p_retailprice * 100)::BIGINT * (40 + p_partkey % 31) + 50) // 100) / 100.0 AS cost_price
FROM part
