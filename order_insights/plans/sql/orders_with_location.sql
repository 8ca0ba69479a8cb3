SELECT * EXCLUDE (row_no) FROM raw_orders LEFT JOIN {{customer_location}} USING (customer_id)
