SELECT list_position(['Até 7', '8–14', '15–21', '22–30', 'Mais de 30'], promised_days_group) AS band_no,
       promised_days_group, count(*) AS pedidos, 100 * sum(is_late) / count(*) AS taxa_atraso
FROM {{labeled_orders}} JOIN {{order_promise_bands}} USING (order_id)
WHERE promised_days > 0
GROUP BY ALL
