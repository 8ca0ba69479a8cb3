SELECT drop_id, record_no, text['customer_id'] AS customer_id, text['customer_unique_id'] AS customer_unique_id,
       wholes['customer_zip_code_prefix'] AS customer_zip_code_prefix,
       text['customer_city'] AS customer_city, text['customer_state'] AS customer_state
FROM {{drop_records}}
WHERE target_table = 'raw_customers'
