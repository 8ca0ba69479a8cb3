SELECT order_id, total_price AS total_order_value, total_freight AS total_freight_value,
       item_count AS total_items
FROM {{order_item_summary}}
