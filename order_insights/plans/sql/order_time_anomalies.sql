WITH flags AS (
    SELECT order_id, o.order_status,
           list_count([o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
                       o.order_delivered_customer_date, o.order_estimated_delivery_date])
           < list_count([r.order_purchase_timestamp, r.order_approved_at, r.order_delivered_carrier_date,
                         r.order_delivered_customer_date, r.order_estimated_delivery_date]) AS unreadable_time,
           o.order_approved_at < o.order_purchase_timestamp AS approved_before_purchase,
           o.order_delivered_carrier_date < o.order_approved_at AS carrier_before_approval,
           o.order_delivered_customer_date < o.order_delivered_carrier_date AS delivered_before_carrier,
           o.order_estimated_delivery_date <= o.order_approved_at AS nonpositive_promise,
           o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL AS delivered_without_time,
           o.order_status IS DISTINCT FROM 'delivered'
               AND o.order_delivered_customer_date IS NOT NULL AS time_without_delivered
    FROM {{parsed_orders}} o JOIN raw_orders r USING (order_id)
)
SELECT order_id, anomaly, order_status
FROM flags UNPIVOT (holds FOR anomaly IN (COLUMNS(* EXCLUDE (order_id, order_status))))
WHERE holds
