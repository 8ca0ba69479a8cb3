SELECT * FROM {{order_item_summary}}
