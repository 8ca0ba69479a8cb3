SELECT order_id, item_count, total_price, total_freight AS total_freight_value
FROM {{order_item_summary}}
