-- Each product id's first catalogue entry.
SELECT * FROM raw_products
WHERE product_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
