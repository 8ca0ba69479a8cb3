SELECT *, (order_delivered_customer_date > order_estimated_delivery_date)::TINYINT AS is_late
FROM {{delivered_orders}}
