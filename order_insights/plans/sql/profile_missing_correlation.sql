WITH declared AS (
    SELECT * FROM {{raw_columns}} WHERE table_name IN ('raw_orders', 'raw_reviews', 'raw_products')
),
flags AS (SELECT table_name, column_name, row_no, (value IS NULL)::INT AS flag FROM {{raw_cells}})
SELECT a.table_name, a.column_name AS column_a, b.column_name AS column_b,
       count(*) FILTER (x.flag + y.flag = 2) AS both_missing,
       CASE WHEN min(x.flag) < max(x.flag) AND min(y.flag) < max(y.flag) THEN corr(x.flag, y.flag) END AS correlation
FROM declared a
JOIN declared b ON b.table_name = a.table_name AND b.place > a.place
LEFT JOIN flags x ON x.table_name = a.table_name AND x.column_name = a.column_name
LEFT JOIN flags y ON y.table_name = a.table_name AND y.column_name = b.column_name AND y.row_no = x.row_no
GROUP BY ALL
