SELECT drop_id, record_no AS "index", c.column_name AS "column",
       if(kind = 'bigint', 'int64', 'float64') AS declared_type, value AS failure_case
FROM {{drop_cells}} c JOIN {{raw_columns}} d ON d.table_name = c.target_table AND d.column_name = c.column_name
WHERE target_table IN ('raw_customers', 'raw_reviews', 'raw_order_items') AND bound AND value IS NOT NULL
  AND (kind = 'bigint' AND whole IS NULL OR kind = 'double' AND number IS NULL)
