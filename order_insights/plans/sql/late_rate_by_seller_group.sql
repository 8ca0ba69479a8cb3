SELECT seller_group, count(*) AS pedidos, 100 * avg(is_late) AS taxa_atraso,
       seller_group || chr(10) || '(n=' || replace(format('{:,}', count(*)), ',', '.') || ')' AS grupo_label
FROM {{labeled_orders}} JOIN {{order_seller_groups}} USING (order_id)
GROUP BY seller_group
