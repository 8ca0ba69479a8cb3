SELECT *,
       date_diff('second', order_approved_at, order_estimated_delivery_date) / 86400 AS promised_days,
       month(order_purchase_timestamp)::INT AS purchase_month,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_weekday,
       hour(order_purchase_timestamp)::INT AS purchase_hour
FROM {{parsed_orders}}
