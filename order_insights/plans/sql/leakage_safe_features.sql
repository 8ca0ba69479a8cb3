SELECT order_id, order_purchase_timestamp, order_approved_at, order_estimated_delivery_date,
       promised_days, purchase_month, purchase_weekday, purchase_hour, customer_state, customer_city,
       item_count, seller_count, total_price, total_freight, is_late
FROM {{order_analysis_table}}
