SELECT purchase_weekday, count(*) AS pedidos,
       round_even(100 * sum(is_late) / count(*) * 100, 0) / 100 AS taxa_atraso
FROM {{order_analysis_table}}
WHERE purchase_weekday IS NOT NULL
GROUP BY purchase_weekday
