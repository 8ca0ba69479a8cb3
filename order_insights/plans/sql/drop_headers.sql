-- The header fields of the files that can be loaded; a repeated name is bound at its first place.
SELECT drop_id, target_table, column_no, field AS column_name,
       column_no = min(column_no) OVER (PARTITION BY drop_id, field) AS bound
FROM {{drop_fields}}
WHERE record_no = -1 AND drop_id IN (SELECT drop_id FROM {{csv_load_status}} WHERE status = 'ok')
