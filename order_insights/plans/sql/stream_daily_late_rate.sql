SELECT order_delivered_customer_date::DATE AS delivery_date, count(*) AS pedidos,
       count(*) FILTER (is_late = 1) AS late_orders, 100 * avg(is_late) AS taxa_atraso
FROM {{latest_updates}}
WHERE is_late IS NOT NULL
GROUP BY delivery_date
