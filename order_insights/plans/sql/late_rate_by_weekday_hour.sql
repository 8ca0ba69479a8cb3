SELECT purchase_weekday, purchase_hour, count(*) AS pedidos, 100 * avg(is_late) AS taxa_atraso
FROM {{order_analysis_table}}
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
