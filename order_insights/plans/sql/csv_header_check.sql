WITH declared AS (SELECT table_name AS target_table, column_name FROM {{raw_columns}}),
found AS (
    SELECT drop_id, target_table, column_name FROM {{drop_headers}} SEMI JOIN declared USING (target_table)
),
wanted AS (
    SELECT drop_id, target_table, declared.column_name FROM found JOIN declared USING (target_table)
)
SELECT drop_id, target_table, 'column_in_schema' AS "check", column_name AS failure_case
FROM (FROM found EXCEPT FROM wanted)
UNION ALL
SELECT drop_id, target_table, 'column_in_dataframe', column_name FROM (FROM wanted EXCEPT FROM found)
