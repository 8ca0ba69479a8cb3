SELECT drop_id, column_no, h.column_name, count(record_no) - count(value) AS n_missing,
       CASE WHEN count(record_no) = 0 OR count(number) < count(value) THEN 'string'
            WHEN count(whole) FILTER (NOT regexp_matches(value, '[.eE]')) = count(record_no) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM {{drop_headers}} h LEFT JOIN {{drop_cells}} USING (drop_id, column_no)
GROUP BY ALL
