SELECT (SELECT round_even(100 * count(order_id) / nullif(count(DISTINCT order_id), 0), 0) / 100
        FROM raw_order_items) AS mean_items,
       (SELECT round_even(100 * count(order_id) / nullif(count(DISTINCT order_id), 0), 0) / 100
        FROM raw_payments) AS mean_payments,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM raw_reviews WHERE order_id IS NOT NULL
                            GROUP BY order_id)) AS max_reviews
