SELECT CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN order_delivered_customer_date IS NULL THEN 'no_delivery_time'
            WHEN order_estimated_delivery_date IS NULL THEN 'no_estimate'
            WHEN order_approved_at IS NULL THEN 'no_approval'
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'late'
            ELSE 'on_time' END AS outcome,
       count(*) AS pedidos,
       100 * count(*) / (SELECT count(*) FROM raw_orders) AS percentual
FROM {{parsed_orders}}
GROUP BY outcome
