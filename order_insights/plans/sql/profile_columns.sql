WITH cells AS (
    SELECT * EXCLUDE (kind), count(value) OVER (PARTITION BY table_name, column_name, value) AS copies
    FROM {{raw_cells}}
)
SELECT table_name, column_name, kind AS data_type, count(row_no) AS n_rows, n_rows - count(value) AS n_missing,
       100 * n_missing / nullif(n_rows, 0) AS missing_pct, count(DISTINCT value) AS n_distinct,
       count(*) FILTER (copies = 1) AS n_single,
       if(kind = 'string', min(value), arg_min(value, number)) AS min_value,
       if(kind = 'string', max(value), arg_max(value, number)) AS max_value,
       n_distinct = 1 AS is_constant, n_rows > 0 AND n_single = n_rows AS is_unique,
       100 * n_missing > n_rows AS is_high_missing
FROM {{raw_columns}} LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, kind
