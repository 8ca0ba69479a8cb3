SELECT * FROM {{validate_all_tables}} WHERE prefix("check", 'str_length(')
