-- The declared columns of the four base tables.
SELECT table_name, position::INTEGER AS position, column_name, data_type, required FROM (VALUES
    ('shoppers', 1, 'customer_id', 'bigint', true),
    ('shoppers', 2, 'name', 'string', true),
    ('shoppers', 3, 'email', 'string', true),
    ('shoppers', 4, 'age', 'int', false),
    ('shoppers', 5, 'gender', 'string', false),
    ('shoppers', 6, 'region', 'string', false),
    ('shoppers', 7, 'acquisition_channel', 'string', false),
    ('shoppers', 8, 'signup_date', 'date', false),
    ('products', 1, 'product_id', 'bigint', true),
    ('products', 2, 'name', 'string', true),
    ('products', 3, 'category', 'string', true),
    ('products', 4, 'unit_price', 'double', true),
    ('products', 5, 'cost_price', 'double', true),
    ('shop_orders', 1, 'order_id', 'bigint', true),
    ('shop_orders', 2, 'customer_id', 'bigint', true),
    ('shop_orders', 3, 'order_date', 'date', true),
    ('shop_orders', 4, 'status', 'string', true),
    ('shop_orders', 5, 'payment_method', 'string', false),
    ('shop_orders', 6, 'discount_pct', 'int', false),
    ('shop_orders', 7, 'loaded_at', 'timestamp_ntz', false),
    ('order_items', 1, 'item_id', 'bigint', true),
    ('order_items', 2, 'order_id', 'bigint', true),
    ('order_items', 3, 'product_id', 'bigint', true),
    ('order_items', 4, 'quantity', 'bigint', true),
    ('order_items', 5, 'unit_price', 'double', true),
    ('order_items', 6, 'discount_pct', 'int', false),
    ('order_items', 7, 'line_total', 'double', true),
    ('order_items', 8, 'loaded_at', 'timestamp_ntz', false)
) AS t(table_name, position, column_name, data_type, required)
