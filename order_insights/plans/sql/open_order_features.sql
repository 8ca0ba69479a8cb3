SELECT order_id, order_purchase_timestamp, order_approved_at, order_estimated_delivery_date,
       promised_days, purchase_month, purchase_weekday, purchase_hour, customer_state, customer_city,
       item_count, seller_count, total_price, total_freight
FROM {{order_time_features}}
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN {{order_item_summary}} USING (order_id)
WHERE order_status IN ('approved', 'invoiced', 'processing', 'shipped')
  AND promised_days IS NOT NULL AND order_delivered_customer_date IS NULL
