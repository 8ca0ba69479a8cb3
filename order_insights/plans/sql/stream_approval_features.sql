SELECT order_id, update_id,
       date_diff('second', order_approved_at, order_estimated_delivery_date) / 86400 AS promised_days,
       month(order_purchase_timestamp)::INT AS purchase_month,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_weekday,
       hour(order_purchase_timestamp)::INT AS purchase_hour,
       customer_state, item_count, seller_count, total_price, total_freight
FROM {{parsed_updates}}
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN {{order_item_summary}} USING (order_id)
WHERE promised_days IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) = 1
