SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids,
       count(DISTINCT customer_state) AS states, count(order_id) AS pedidos,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM raw_customers LEFT JOIN {{parsed_orders}} USING (customer_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING customer_ids > 1
