SELECT table_name, column_name,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value)::INT AS value_rank,
       value AS value_text, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share_pct
FROM {{raw_cells}}
WHERE kind = 'string' AND value IS NOT NULL
GROUP BY table_name, column_name, value
QUALIFY value_rank <= 10
