SELECT order_id, seller_count, if(seller_count > 1, 'Mais de um', 'Um vendedor') AS seller_group
FROM raw_orders LEFT JOIN {{order_item_summary}} USING (order_id)
