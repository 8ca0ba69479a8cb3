-- The orders with their five times parsed; any other layout, and an impossible date, is null.
SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(COLUMNS('_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(COLUMNS('_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S') END
FROM raw_orders
