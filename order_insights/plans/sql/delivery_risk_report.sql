SELECT 'overall' AS dimension, 'all' AS group_value, count(*) AS pedidos, 100 * avg(is_late) AS taxa_atraso
FROM {{labeled_orders}} HAVING count(*) > 0
UNION ALL SELECT 'promise_band', promised_days_group, pedidos, taxa_atraso FROM {{late_rate_by_promise_band}}
UNION ALL SELECT 'seller_group', seller_group, pedidos, taxa_atraso FROM {{late_rate_by_seller_group}}
UNION ALL SELECT 'customer_state', customer_state, pedidos, taxa_atraso FROM {{late_rate_by_state}}
UNION ALL SELECT 'purchase_month', purchase_month::TEXT, pedidos, taxa_atraso FROM {{late_rate_by_month}}
