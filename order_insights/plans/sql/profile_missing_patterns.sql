SELECT table_name, pattern, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share_pct
FROM (SELECT table_name, string_agg((value IS NULL)::INT, '' ORDER BY place) AS pattern
      FROM {{raw_cells}} GROUP BY table_name, row_no)
GROUP BY table_name, pattern
