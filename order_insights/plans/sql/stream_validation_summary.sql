SELECT received_at::DATE AS received_date, "column", "check", count(DISTINCT update_id) AS ocorrencias
FROM {{validate_order_updates}} JOIN order_updates ON update_id = "index"
GROUP BY ALL
