WITH sales AS (SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL),
past AS (SELECT * FROM sales JOIN {{labeled_orders}} USING (order_id))
SELECT s.order_id, s.seller_id, count(past.order_id) AS prior_orders,
       count(*) FILTER (past.is_late = 1) AS prior_late, 100 * avg(past.is_late) AS prior_late_pct
FROM sales s
JOIN {{parsed_orders}} o ON o.order_id = s.order_id AND o.order_approved_at IS NOT NULL
LEFT JOIN past ON past.seller_id = s.seller_id AND past.order_id <> s.order_id
              AND past.order_delivered_customer_date < o.order_approved_at
GROUP BY ALL
