-- Each distinct line re-priced from the catalogue.
SELECT l.item_id, p.unit_price AS list_price,
       CASE WHEN p.unit_price IS NULL THEN NULL
            ELSE ((round(p.unit_price * 100)::BIGINT * l.quantity * (100 - coalesce(l.discount_pct, 0)) + 50) // 100) / 100.0
       END AS priced_total
FROM (SELECT DISTINCT * FROM order_items) l LEFT JOIN products p ON l.product_id = p.product_id
