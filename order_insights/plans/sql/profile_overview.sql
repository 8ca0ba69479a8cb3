WITH contents AS (
    SELECT table_name, row_no, list(value ORDER BY place) AS content, count(*) - count(value) AS gaps
    FROM {{raw_cells}} GROUP BY ALL
),
widths AS (SELECT table_name, count(*)::INT AS n_columns FROM {{raw_columns}} GROUP BY ALL)
SELECT table_name, count(row_no) AS n_rows, n_columns, coalesce(sum(gaps), 0)::BIGINT AS missing_cells,
       100 * missing_cells / nullif(n_rows * n_columns, 0) AS missing_pct,
       n_rows - count(DISTINCT content) AS duplicate_rows,
       100 * duplicate_rows / nullif(n_rows, 0) AS duplicate_pct
FROM widths LEFT JOIN contents USING (table_name)
GROUP BY table_name, n_columns
