WITH located AS (
    SELECT order_id, customer_state, o.order_approved_at AS approved,
           h.order_delivered_customer_date AS delivered, is_late
    FROM {{parsed_orders}} o
    JOIN raw_customers USING (customer_id)
    LEFT JOIN {{labeled_orders}} h USING (order_id)
    WHERE o.order_approved_at IS NOT NULL AND customer_state IS NOT NULL
),
weeks AS (SELECT *, approved - INTERVAL 168 HOUR AS since FROM located)
SELECT w.order_id, w.customer_state,
       count(*) FILTER (x.approved >= since AND x.approved < w.approved) AS approved_7d,
       count(*) FILTER (x.delivered >= since AND x.delivered < w.approved) AS delivered_7d,
       count(*) FILTER (x.delivered >= since AND x.delivered < w.approved AND x.is_late = 1) AS late_7d
FROM weeks w LEFT JOIN located x ON x.customer_state = w.customer_state AND x.order_id <> w.order_id
GROUP BY ALL
