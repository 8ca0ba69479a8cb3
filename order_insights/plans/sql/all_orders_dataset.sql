SELECT o.*, i.* EXCLUDE (order_id), c.customer_city, c.customer_state
FROM {{orders_with_target}} o
LEFT JOIN {{order_item_totals}} i USING (order_id)
LEFT JOIN raw_customers c USING (customer_id)
