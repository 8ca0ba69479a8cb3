-- One row per record of the files that can be loaded, with its values and numbers by header name.
SELECT drop_id, target_table, record_no, map(list(column_name), list(value)) AS text,
       map(list(column_name), list(number)) AS numbers, map(list(column_name), list(whole)) AS wholes
FROM {{drop_cells}}
WHERE bound
GROUP BY ALL
