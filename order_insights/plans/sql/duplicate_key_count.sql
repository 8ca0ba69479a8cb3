SELECT table_name, column_name, n_rows, n_rows - n_distinct - (n_missing > 0)::INT AS repeated_rows
FROM {{profile_columns}} JOIN {{raw_columns}} USING (table_name, column_name)
WHERE place = 1
  AND table_name IN ('raw_orders', 'raw_customers', 'raw_products', 'raw_sellers', 'raw_category_translation')
