SELECT table_name, column_name, count(number) AS n_values, count(row_no) - n_values AS n_missing,
       count(*) FILTER (number = 0) AS n_zero, count(*) FILTER (number < 0) AS n_negative,
       avg(number) AS mean_value, stddev_samp(number) AS std_value, min(number) AS min_value,
       quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM {{raw_columns}} LEFT JOIN {{raw_cells}} USING (table_name, column_name, kind)
WHERE kind <> 'string'
GROUP BY table_name, column_name
