WITH per_order AS (
    SELECT (SELECT count(*) FROM raw_order_items c WHERE c.order_id = o.order_id) AS raw_order_items,
           (SELECT count(*) FROM raw_payments c WHERE c.order_id = o.order_id) AS raw_payments,
           (SELECT count(*) FROM raw_reviews c WHERE c.order_id = o.order_id) AS raw_reviews
    FROM raw_orders o
)
SELECT child_table, child_rows, count(*) AS pedidos,
       100 * count(*) / (SELECT count(*) FROM raw_orders) AS percentual
FROM per_order UNPIVOT (child_rows FOR child_table IN (raw_order_items, raw_payments, raw_reviews))
GROUP BY child_table, child_rows
