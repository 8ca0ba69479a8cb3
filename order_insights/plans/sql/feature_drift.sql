WITH binned AS (
    SELECT order_approved_at >= DATE '2024-07-01' AS is_recent,
           round_even(promised_days, 0)::BIGINT::TEXT AS promised_days,
           purchase_month::TEXT AS purchase_month, customer_state,
           round(log2(1 + greatest(if(isfinite(COLUMNS('_count$|^total_')), COLUMNS('_count$|^total_'), 0), 0)))::TEXT
    FROM {{order_analysis_table}}
),
shares AS (
    SELECT feature, count(*) FILTER (NOT is_recent) AS earlier, count(*) FILTER (is_recent) AS recent,
           (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY feature) AS p,
           (recent + 0.5) / sum(recent + 0.5) OVER (PARTITION BY feature) AS q
    FROM binned UNPIVOT INCLUDE NULLS (bin FOR feature IN (COLUMNS(* EXCLUDE is_recent)))
    GROUP BY feature, bin
)
SELECT feature, sum(earlier)::BIGINT AS earlier_orders, sum(recent)::BIGINT AS recent_orders,
       CASE WHEN earlier_orders > 0 AND recent_orders > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index
FROM shares
GROUP BY feature
