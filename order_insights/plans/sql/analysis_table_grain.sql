SELECT count(*) AS n_rows, count(*) - count(DISTINCT order_id) AS repeated_rows,
       (SELECT count(*) FROM {{labeled_orders}}) AS cohort_rows,
       n_rows = (SELECT count(*) FROM {{labeled_orders}}) AND repeated_rows = 0 AS one_row_per_order
FROM {{order_analysis_table}}
