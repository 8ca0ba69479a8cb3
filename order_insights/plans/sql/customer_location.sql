SELECT customer_id, customer_state, customer_city FROM raw_customers
