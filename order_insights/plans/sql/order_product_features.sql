WITH usable AS (
    SELECT product_id, product_category_name AS category,
           CASE WHEN COLUMNS('_(g|cm)$') > 0 AND NOT isnan(COLUMNS('_(g|cm)$')) THEN COLUMNS('_(g|cm)$') END
    FROM {{first_products}}
)
SELECT order_id,
       count(*) FILTER (p.product_id IS NULL) AS unknown_items,
       count(DISTINCT category) AS category_count,
       sum(product_weight_g) AS total_weight_g,
       sum(product_length_cm * product_height_cm * product_width_cm) AS total_volume_cm3,
       list(category ORDER BY if(isnan(price), NULL, price) DESC NULLS LAST, row_no)[1] AS main_category
FROM raw_order_items i LEFT JOIN usable p ON p.product_id = i.product_id
WHERE order_id IS NOT NULL
GROUP BY order_id
