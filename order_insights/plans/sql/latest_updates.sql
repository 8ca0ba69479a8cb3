-- Each order's latest update, labeled if it reports a dated delivery.
SELECT *, count(*) OVER (PARTITION BY order_id) AS n_updates,
       CASE WHEN order_status = 'delivered' AND order_approved_at IS NOT NULL
            THEN (order_delivered_customer_date > order_estimated_delivery_date)::TINYINT END AS is_late
FROM {{parsed_updates}}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
