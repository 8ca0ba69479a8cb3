SELECT customer_state, count(*) AS pedidos, median(promised_days) AS median_promised_days,
       median(taken) AS median_delivery_days, quantile_cont(taken, 0.95) AS p95_delivery_days
FROM (SELECT *, date_diff('second', order_approved_at, order_delivered_customer_date) / 86400 AS taken
      FROM {{order_analysis_table}})
WHERE customer_state IS NOT NULL
GROUP BY customer_state
