SELECT * EXCLUDE (row_no) FROM raw_orders LEFT JOIN {{order_item_summary}} USING (order_id)
