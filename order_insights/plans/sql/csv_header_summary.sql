SELECT target_table, "check", failure_case, count(*) AS n_files FROM {{csv_header_check}} GROUP BY ALL
