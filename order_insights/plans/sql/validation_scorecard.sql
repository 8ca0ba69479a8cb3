SELECT table_name, n_rows, count("index") AS failures, count(DISTINCT "index") AS failing_rows,
       failures = 0 AS passed
FROM {{profile_overview}} LEFT JOIN {{validate_all_tables}} ON "table" = table_name
GROUP BY table_name, n_rows
