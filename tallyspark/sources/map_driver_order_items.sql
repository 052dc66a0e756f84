-- Stand-in retail order lines with a unique line key and priced totals.
SELECT l.l_orderkey * 100 + row_number() OVER (PARTITION BY l.l_orderkey ORDER BY l.l_linenumber NULLS FIRST, l.l_partkey NULLS FIRST, l.l_suppkey NULLS FIRST, l.l_quantity NULLS FIRST) AS item_id,
       l.l_orderkey AS order_id, l.l_partkey AS product_id, l.l_quantity::BIGINT AS quantity, p.p_retailprice AS unit_price,
       [0, 0, 0, 5, 10, 15, 20][l.l_orderkey % 7 + 1]::INTEGER AS discount_pct,
       ((round(p.p_retailprice * 100)::BIGINT * l.l_quantity::BIGINT * (100 - [0, 0, 0, 5, 10, 15, 20][l.l_orderkey % 7 + 1]) + 50) // 100) / 100.0 AS line_total
FROM lineitem l LEFT JOIN part p ON l.l_partkey = p.p_partkey
