-- The data columns of the nine raw tables, with their place and stored type.
SELECT table_name, column_name, place,
       CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS kind
FROM (
    SELECT 'raw_orders' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_customers', row_number() OVER (), * FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_order_items', row_number() OVER (), * FROM (DESCRIBE raw_order_items)
    UNION ALL SELECT 'raw_payments', row_number() OVER (), * FROM (DESCRIBE raw_payments)
    UNION ALL SELECT 'raw_reviews', row_number() OVER (), * FROM (DESCRIBE raw_reviews)
    UNION ALL SELECT 'raw_products', row_number() OVER (), * FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_sellers', row_number() OVER (), * FROM (DESCRIBE raw_sellers)
    UNION ALL SELECT 'raw_geolocation', row_number() OVER (), * FROM (DESCRIBE raw_geolocation)
    UNION ALL SELECT 'raw_category_translation', row_number() OVER (), * FROM (DESCRIBE raw_category_translation)
)
WHERE column_name <> 'row_no'
