SELECT coalesce(floor(max_km / 250) * 250, -1)::INT AS from_km, count(*) AS pedidos,
       100 * avg(is_late) AS taxa_atraso
FROM {{labeled_orders}} JOIN {{order_shipping_distance}} USING (order_id)
GROUP BY from_km
