WITH sales AS (
    SELECT order_id, seller_id,
           min(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S'))
               FILTER (regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')) AS due
    FROM raw_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, count(*) AS pedidos, 100 * avg(is_late) AS taxa_atraso,
       count(*) FILTER (order_delivered_carrier_date > due) AS missed_limit,
       count(*) FILTER (order_delivered_carrier_date > due AND is_late = 1) AS missed_and_late
FROM sales JOIN {{labeled_orders}} USING (order_id)
GROUP BY seller_id
