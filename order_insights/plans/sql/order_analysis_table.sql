SELECT o.*, i.* EXCLUDE (order_id), c.customer_state, c.customer_city,
       t.promised_days, t.purchase_month, t.purchase_weekday, t.purchase_hour
FROM {{labeled_orders}} o
LEFT JOIN raw_customers c USING (customer_id)
LEFT JOIN {{order_item_summary}} i USING (order_id)
JOIN {{order_time_features}} t USING (order_id)
