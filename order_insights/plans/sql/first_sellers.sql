-- Each seller id's first entry.
SELECT * FROM raw_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY seller_id)
