SELECT order_status, count(*) AS pedidos,
       count(*) FILTER (delivered > estimated) AS target_late,
       count(*) FILTER (delivered <= estimated) AS known_on_time,
       count(*) FILTER (delivered IS NULL OR estimated IS NULL) AS unknown_outcome,
       count(*) FILTER (delivered IS NULL AND estimated < TIMESTAMP '2025-01-01') AS overdue
FROM (SELECT order_status, order_delivered_customer_date AS delivered,
             order_estimated_delivery_date AS estimated
      FROM {{parsed_orders}})
GROUP BY order_status
