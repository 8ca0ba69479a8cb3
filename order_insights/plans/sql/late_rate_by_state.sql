SELECT customer_state, count(*) AS pedidos, 100 * sum(is_late) / count(*) AS taxa_atraso
FROM {{order_analysis_table}}
WHERE customer_state IS NOT NULL
GROUP BY customer_state
HAVING count(*) >= 100
