WITH memberships AS (
    SELECT DISTINCT order_id, product_category_name, is_late
    FROM raw_order_items JOIN {{first_products}} USING (product_id) JOIN {{labeled_orders}} USING (order_id)
    WHERE product_category_name IS NOT NULL
),
english AS (
    SELECT * FROM raw_category_translation
    QUALIFY row_no = min(row_no) OVER (PARTITION BY product_category_name)
)
SELECT product_category_name, product_category_name_english, count(*) AS pedidos,
       100 * avg(is_late) AS taxa_atraso
FROM memberships LEFT JOIN english USING (product_category_name)
GROUP BY ALL
