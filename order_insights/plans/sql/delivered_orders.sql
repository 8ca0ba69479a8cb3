SELECT * FROM {{parsed_orders}}
WHERE order_status = 'delivered'
  AND order_approved_at IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
