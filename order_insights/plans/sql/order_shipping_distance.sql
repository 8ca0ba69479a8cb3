WITH centres AS MATERIALIZED {{zip_centroids}},
legs AS (
    SELECT o.order_id, i.seller_id, a.lat AS origin,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
    FROM raw_orders o
    LEFT JOIN raw_customers c USING (customer_id)
    LEFT JOIN (SELECT DISTINCT order_id, seller_id FROM raw_order_items) i USING (order_id)
    LEFT JOIN {{first_sellers}} s USING (seller_id)
    LEFT JOIN centres a ON a.zip_code_prefix = s.seller_zip_code_prefix
    LEFT JOIN centres b ON b.zip_code_prefix = c.customer_zip_code_prefix
)
SELECT order_id, count(seller_id) AS seller_count, count(origin) AS located_sellers,
       max(km) AS max_km, avg(km) AS mean_km
FROM legs
GROUP BY order_id
