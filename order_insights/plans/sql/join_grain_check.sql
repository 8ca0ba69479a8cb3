WITH counts AS (SELECT table_name, column_name, value, count(*) AS n FROM {{raw_cells}} GROUP BY ALL),
joins (join_name, left_table, left_key, right_table, right_key) AS (VALUES
    ('orders -> items', 'raw_orders', 'order_id', 'raw_order_items', 'order_id'),
    ('orders -> payments', 'raw_orders', 'order_id', 'raw_payments', 'order_id'),
    ('orders -> reviews', 'raw_orders', 'order_id', 'raw_reviews', 'order_id'),
    ('orders -> customers', 'raw_orders', 'customer_id', 'raw_customers', 'customer_id'),
    ('items -> products', 'raw_order_items', 'product_id', 'raw_products', 'product_id'),
    ('items -> sellers', 'raw_order_items', 'seller_id', 'raw_sellers', 'seller_id'),
    ('customers -> geolocation', 'raw_customers', 'customer_zip_code_prefix',
     'raw_geolocation', 'geolocation_zip_code_prefix')
),
repeating AS (SELECT DISTINCT table_name, column_name FROM counts WHERE n > 1)
SELECT join_name, coalesce(sum(l.n), 0)::BIGINT AS left_rows,
       coalesce(sum(l.n * coalesce(r.n, 1)), 0)::BIGINT AS joined_rows,
       count(x.table_name) = 0 AS many_to_one,
       many_to_one AND count(*) FILTER (l.n > 1) = 0 AS one_to_one,
       joined_rows = left_rows AS keeps_grain
FROM joins
LEFT JOIN repeating x ON x.table_name = right_table AND x.column_name = right_key
LEFT JOIN counts l ON l.table_name = left_table AND l.column_name = left_key
LEFT JOIN counts r ON r.table_name = right_table AND r.column_name = right_key
                  AND r.value IS NOT DISTINCT FROM l.value
GROUP BY join_name
