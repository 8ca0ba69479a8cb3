SELECT * FROM raw_orders ORDER BY row_no LIMIT 5
