SELECT drop_id, target_table, min(drop_id) OVER (PARTITION BY target_table, csv_text) AS first_drop_id
FROM csv_drops
WHERE csv_text <> ''
QUALIFY drop_id > first_drop_id
