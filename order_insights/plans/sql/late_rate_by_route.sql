WITH routes AS (
    SELECT DISTINCT order_id, seller_state, customer_state, is_late,
           date_diff('second', order_approved_at, order_delivered_carrier_date) / 86400 AS handling,
           date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 86400 AS transit
    FROM raw_order_items JOIN {{first_sellers}} USING (seller_id) JOIN {{order_analysis_table}} USING (order_id)
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS pedidos, 100 * avg(is_late) AS taxa_atraso,
       avg(handling) FILTER (handling >= 0) AS mean_handling_days,
       avg(transit) FILTER (transit >= 0) AS mean_transit_days
FROM routes
GROUP BY ALL
