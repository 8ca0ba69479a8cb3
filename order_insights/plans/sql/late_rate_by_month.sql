SELECT purchase_month, count(*) AS pedidos, 100 * avg(is_late) AS taxa_atraso
FROM {{order_analysis_table}}
WHERE purchase_month IS NOT NULL
GROUP BY purchase_month
