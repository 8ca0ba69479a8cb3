SELECT * FROM {{validate_all_tables}}
