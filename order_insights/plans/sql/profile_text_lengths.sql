SELECT table_name, column_name, count(value) AS n_values, min(length(value))::INT AS min_length,
       avg(length(value)) AS mean_length, max(length(value))::INT AS max_length,
       count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
       count(*) FILTER (regexp_matches(value, '[^\x00-\x7f]')) AS n_non_ascii
FROM {{raw_columns}} LEFT JOIN {{raw_cells}} USING (table_name, column_name, kind)
WHERE kind = 'string'
GROUP BY table_name, column_name
