WITH cells AS (
    SELECT DISTINCT * FROM order_updates UNPIVOT INCLUDE NULLS (value FOR name IN (
        order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date))
)
SELECT 'order_updates' AS "table", 'Column' AS schema_context, name AS "column",
       if(value IS NULL, 'not_nullable', 'isin') AS "check", if(value IS NULL, NULL, 0) AS check_number,
       value AS failure_case, update_id AS "index"
FROM cells
WHERE value IS NULL
   OR name = 'order_status' AND value NOT IN ('delivered', 'invoiced', 'shipped', 'processing',
                                              'unavailable', 'canceled', 'created', 'approved')
