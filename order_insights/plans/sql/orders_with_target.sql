SELECT *, coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::TINYINT AS target
FROM {{parsed_orders}}
