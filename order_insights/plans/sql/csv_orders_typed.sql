WITH written AS (
    SELECT drop_id, record_no, text['order_id'] AS order_id, text['customer_id'] AS customer_id,
           text['order_status'] AS order_status, text['order_purchase_timestamp'] AS order_purchase_timestamp,
           text['order_approved_at'] AS order_approved_at,
           text['order_delivered_carrier_date'] AS order_delivered_carrier_date,
           text['order_delivered_customer_date'] AS order_delivered_customer_date,
           text['order_estimated_delivery_date'] AS order_estimated_delivery_date
    FROM {{drop_records}}
    WHERE target_table = 'raw_orders' AND list_has_all(map_keys(text), [
        'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
        'order_delivered_customer_date', 'order_estimated_delivery_date'])
)
SELECT drop_id, record_no, order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(COLUMNS('_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S') END
FROM written
