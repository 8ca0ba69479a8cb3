SELECT * FROM {{order_item_summary}} ORDER BY order_id LIMIT 5
