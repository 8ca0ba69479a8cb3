-- Fifty equal bins for every numeric column and for the five order times.
WITH finite AS (
    SELECT column_name, number AS x FROM {{raw_cells}} WHERE isfinite(number)
    UNION ALL
    SELECT column_name, epoch(time)
    FROM {{parsed_orders}} UNPIVOT (time FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
),
ranges AS (SELECT column_name, min(x) AS low, max(x) - min(x) AS width FROM finite GROUP BY ALL),
bins AS (SELECT *, unnest(range(if(width = 0, 1, 50)))::INT AS bin_no FROM ranges),
placed AS (
    SELECT column_name, x, if(width = 0, 0, least(floor((x - low) * 50 / width), 49))::INT AS bin_no
    FROM finite JOIN ranges USING (column_name)
)
SELECT column_name, bin_no, low + bin_no * width / 50 AS lower_edge, count(x) AS n_values
FROM bins LEFT JOIN placed USING (column_name, bin_no)
GROUP BY ALL
