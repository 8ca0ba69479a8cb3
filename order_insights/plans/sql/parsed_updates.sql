-- Each update of a named order once, with its five times parsed.
SELECT DISTINCT update_id, changed_at, order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(COLUMNS('^order_.*_(timestamp|at|date)$'), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(COLUMNS('^order_.*_(timestamp|at|date)$'), '%Y-%m-%d %H:%M:%S') END
FROM order_updates
WHERE order_id IS NOT NULL
