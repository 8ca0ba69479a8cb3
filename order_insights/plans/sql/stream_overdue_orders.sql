SELECT order_id, order_status, order_estimated_delivery_date,
       date_diff('microsecond', order_estimated_delivery_date, clock) / 86400e6 AS days_overdue
FROM (SELECT *, max(changed_at) OVER () AS clock FROM {{latest_updates}})
WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
  AND order_delivered_customer_date IS NULL AND order_estimated_delivery_date < clock
