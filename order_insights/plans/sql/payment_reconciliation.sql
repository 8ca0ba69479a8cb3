WITH receipts AS (
    SELECT order_id, coalesce(sum(payment_value) FILTER (NOT isnan(payment_value)), 0) AS paid
    FROM raw_payments GROUP BY order_id
)
SELECT order_id, total_price + total_freight AS billed, paid,
       CASE WHEN billed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payments'
            WHEN paid - billed > 0.005 THEN 'overpaid'
            WHEN billed - paid > 0.005 THEN 'underpaid' END AS finding
FROM raw_orders LEFT JOIN {{order_item_summary}} USING (order_id) LEFT JOIN receipts USING (order_id)
WHERE finding IS NOT NULL
