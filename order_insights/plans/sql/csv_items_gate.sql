SELECT drop_id, record_no, text['order_id'] AS order_id, wholes['order_item_id'] AS order_item_id,
       text['product_id'] AS product_id, text['seller_id'] AS seller_id,
       text['shipping_limit_date'] AS shipping_limit_date, numbers['price'] AS price,
       numbers['freight_value'] AS freight_value
FROM {{drop_records}}
WHERE target_table = 'raw_order_items' AND drop_id NOT IN (SELECT drop_id FROM {{csv_header_check}})
QUALIFY bool_and(coalesce(list_count(map_values(text)) = 7 AND order_item_id >= 1 AND price > 0
                          AND freight_value >= 0, false)) OVER (PARTITION BY drop_id)
