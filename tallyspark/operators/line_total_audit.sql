-- Lines whose stored total is missing or mispriced.
SELECT item_id, line_total, expected_total FROM (
    SELECT item_id, line_total,
           ((round(unit_price * 100)::BIGINT * quantity * (100 - coalesce(discount_pct, 0)) + 50) // 100) / 100.0
               AS expected_total
    FROM (SELECT DISTINCT * FROM order_items))
WHERE line_total IS NULL OR round(line_total * 100) <> round(expected_total * 100)
