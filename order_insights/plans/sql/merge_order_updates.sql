WITH latest AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at), update_id
    FROM order_updates
    WHERE order_id IS NOT NULL AND changed_at >= TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted') AS merge_action
FROM latest
UNION ALL
SELECT * EXCLUDE (row_no), NULL, 'kept' FROM raw_orders ANTI JOIN latest USING (order_id)
