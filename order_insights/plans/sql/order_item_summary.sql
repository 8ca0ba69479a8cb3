SELECT order_id, count(order_item_id) AS item_count, count(DISTINCT seller_id) AS seller_count,
       coalesce(sum(price) FILTER (NOT isnan(price)), 0) AS total_price,
       coalesce(sum(freight_value) FILTER (NOT isnan(freight_value)), 0) AS total_freight
FROM raw_order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
