-- The child rows of the nine relationships, each with whether its key has a parent.
WITH cells AS {{raw_cells}},
links (relacao, child, child_column, parent, parent_column) AS (VALUES
    ('orders -> customers', 'raw_orders', 'customer_id', 'raw_customers', 'customer_id'),
    ('items -> orders', 'raw_order_items', 'order_id', 'raw_orders', 'order_id'),
    ('items -> products', 'raw_order_items', 'product_id', 'raw_products', 'product_id'),
    ('items -> sellers', 'raw_order_items', 'seller_id', 'raw_sellers', 'seller_id'),
    ('payments -> orders', 'raw_payments', 'order_id', 'raw_orders', 'order_id'),
    ('reviews -> orders', 'raw_reviews', 'order_id', 'raw_orders', 'order_id'),
    ('customers -> geolocation (zip)', 'raw_customers', 'customer_zip_code_prefix',
     'raw_geolocation', 'geolocation_zip_code_prefix'),
    ('sellers -> geolocation (zip)', 'raw_sellers', 'seller_zip_code_prefix',
     'raw_geolocation', 'geolocation_zip_code_prefix'),
    ('products -> category_translation', 'raw_products', 'product_category_name',
     'raw_category_translation', 'product_category_name')
)
SELECT relacao, c.row_no, c.value AS child_key, p.table_name IS NOT NULL AS has_parent
FROM links
LEFT JOIN cells c ON c.table_name = child AND c.column_name = child_column
                 AND (c.table_name <> 'raw_products' OR c.value IS NOT NULL)
LEFT JOIN (SELECT DISTINCT table_name, column_name, value FROM cells) p
       ON p.table_name = parent AND p.column_name = parent_column AND p.value IS NOT DISTINCT FROM c.value
