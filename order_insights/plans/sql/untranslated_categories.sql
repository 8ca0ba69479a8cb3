SELECT product_category_name, count(DISTINCT p.row_no) AS product_rows, count(DISTINCT i.row_no) AS item_rows
FROM {{categorised_products}} p
ANTI JOIN raw_category_translation USING (product_category_name)
LEFT JOIN raw_order_items i USING (product_id)
GROUP BY product_category_name
