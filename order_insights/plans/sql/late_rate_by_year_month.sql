WITH months AS (
    SELECT year(order_purchase_timestamp)::INT AS purchase_year, purchase_month,
           count(*) AS pedidos, 100 * avg(is_late) AS taxa_atraso
    FROM {{order_analysis_table}}
    WHERE purchase_month IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, earlier.taxa_atraso AS taxa_prior_year, pooled.taxa_atraso AS taxa_pooled
FROM months m
JOIN {{late_rate_by_month}} pooled ON pooled.purchase_month = m.purchase_month
LEFT JOIN months earlier
       ON earlier.purchase_month = m.purchase_month AND earlier.purchase_year = m.purchase_year - 1
