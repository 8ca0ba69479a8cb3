SELECT * FROM {{histograms}} WHERE regexp_matches(column_name, '^order_.*_(timestamp|at|date)$')
