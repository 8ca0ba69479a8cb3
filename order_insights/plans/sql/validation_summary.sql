SELECT "table", "column", "check", count(*) AS ocorrencias FROM {{validate_all_tables}} GROUP BY ALL
