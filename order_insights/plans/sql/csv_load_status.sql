WITH records AS (
    SELECT drop_id, record_no, count(*) AS width,
           first(count(*)) OVER (PARTITION BY drop_id ORDER BY record_no) AS header_width
    FROM {{drop_fields}} GROUP BY drop_id, record_no
)
SELECT drop_id, target_table,
       CASE WHEN regexp_full_match(csv_text, '\x{feff}?(\r?\n)*') THEN 'empty'
            WHEN bool_and(width <= header_width) THEN 'ok'
            ELSE 'malformed' END AS status,
       if(status = 'ok', max(header_width), NULL)::INT AS n_columns,
       if(status = 'ok', count(*) - 1, NULL) AS n_records,
       if(status = 'ok', count(*) FILTER (width < header_width), NULL) AS short_records
FROM csv_drops LEFT JOIN records USING (drop_id)
GROUP BY drop_id, target_table, csv_text
