WITH measures AS (SELECT * FROM {{raw_columns}} WHERE table_name = 'raw_products' AND kind = 'double'),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b
    FROM measures a JOIN measures b ON b.place > a.place
),
present AS (SELECT column_name, row_no, number FROM {{raw_cells}} WHERE number IS NOT NULL),
ranked AS (
    SELECT column_a, column_b,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY x.number)
               + (count(*) OVER (PARTITION BY column_a, column_b, x.number) - 1) / 2 AS a,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY y.number)
               + (count(*) OVER (PARTITION BY column_a, column_b, y.number) - 1) / 2 AS b
    FROM pairs
    JOIN present x ON x.column_name = column_a
    JOIN present y ON y.column_name = column_b AND y.row_no = x.row_no
)
SELECT column_a, column_b, count(a) AS n_rows,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM pairs LEFT JOIN ranked USING (column_a, column_b)
GROUP BY ALL
