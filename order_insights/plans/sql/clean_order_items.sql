SELECT * FROM raw_order_items
WHERE row_no IN (SELECT row_no FROM {{quarantine_order_items}} WHERE accepted)
