SELECT purchase_hour, count(*) AS pedidos FROM {{order_time_features}} GROUP BY ALL
