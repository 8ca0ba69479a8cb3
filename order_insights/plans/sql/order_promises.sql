SELECT order_id, order_approved_at, order_estimated_delivery_date, promised_days
FROM {{order_time_features}}
