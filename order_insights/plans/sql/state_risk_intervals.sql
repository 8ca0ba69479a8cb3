WITH states AS (
    SELECT customer_state, count(*) AS n, sum(is_late) AS late, 1.959964::DOUBLE AS z
    FROM {{order_analysis_table}}
    WHERE customer_state IS NOT NULL
    GROUP BY customer_state
)
SELECT customer_state, n AS pedidos, 100 * late / n AS taxa_atraso,
       100 * (late + z * z / 2 - z * sqrt(late * (n - late) / n + z * z / 4)) / (n + z * z) AS taxa_low,
       100 * (late + z * z / 2 + z * sqrt(late * (n - late) / n + z * z / 4)) / (n + z * z) AS taxa_high
FROM states
