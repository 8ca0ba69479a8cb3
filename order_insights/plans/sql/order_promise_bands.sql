SELECT order_id, promised_days,
       CASE WHEN promised_days > 30 THEN 'Mais de 30'
            WHEN promised_days > 21 THEN '22–30'
            WHEN promised_days > 14 THEN '15–21'
            WHEN promised_days > 7 THEN '8–14'
            WHEN promised_days > 0 THEN 'Até 7' END AS promised_days_group
FROM {{order_time_features}}
