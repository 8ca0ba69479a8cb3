SELECT (SELECT count(*) = count(DISTINCT [order_id]) FROM raw_orders) AS order_id_unique,
       (SELECT count(*) = count(DISTINCT [customer_id]) FROM raw_customers) AS customer_id_unique
