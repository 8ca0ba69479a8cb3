WITH cells AS {{raw_cells}},
bounds (columns, lowest, exclusive, highest) AS (VALUES
    ('.*_zip_code_prefix', '1000', false, '99999'),
    ('order_item_id|payment_sequential', '1', false, NULL),
    ('price|product_.*_(g|cm)', '0', true, NULL),
    ('freight_value|payment_value|product_.*_(lenght|qty)', '0', false, NULL),
    ('payment_installments', '0', false, '24'),
    ('review_score', '1', false, '5'),
    ('geolocation_lat', '-34.0', false, '6.0'),
    ('geolocation_lng', '-74.0', false, '-32.0')
),
bounded AS (
    SELECT * FROM cells
    JOIN (SELECT column_name, bounds.* FROM {{raw_columns}} JOIN bounds ON regexp_full_match(column_name, columns))
    USING (column_name)
),
failures AS (
    SELECT table_name, column_name, 'not_nullable' AS name, NULL::INT AS place, value, row_no
    FROM cells
    WHERE value IS NULL AND NOT regexp_matches(column_name, '^(order_approved|order_delivered|review_comment)_')
      AND (table_name <> 'raw_products' OR column_name = 'product_id')
    UNION ALL
    SELECT table_name, column_name, 'field_uniqueness', NULL, value, row_no
    FROM cells
    WHERE place = 1 AND table_name IN ('raw_orders', 'raw_customers', 'raw_products', 'raw_sellers',
                                       'raw_category_translation')
    QUALIFY count(value) OVER (PARTITION BY table_name, value) > 1
    UNION ALL
    SELECT table_name, column_name, 'isin', 0, value, row_no
    FROM cells
    WHERE column_name = 'order_status' AND value NOT IN ('delivered', 'invoiced', 'shipped', 'processing',
                                                         'unavailable', 'canceled', 'created', 'approved')
       OR column_name = 'payment_type' AND value NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card',
                                                         'not_defined')
    UNION ALL
    SELECT table_name, column_name, 'str_length(2, 2)', 0, value, row_no
    FROM cells WHERE suffix(column_name, '_state') AND length(value) <> 2
    UNION ALL
    SELECT table_name, column_name, if(exclusive, 'greater_than(', 'greater_than_or_equal_to(') || lowest || ')',
           0, value, row_no
    FROM bounded WHERE number < lowest::DOUBLE OR exclusive AND number = lowest::DOUBLE
    UNION ALL
    SELECT table_name, column_name, 'less_than_or_equal_to(' || highest || ')', 1, value, row_no
    FROM bounded WHERE number > highest::DOUBLE
)
SELECT table_name AS "table", 'Column' AS schema_context, column_name AS "column", name AS "check",
       place AS check_number, value AS failure_case, row_no AS "index"
FROM failures
