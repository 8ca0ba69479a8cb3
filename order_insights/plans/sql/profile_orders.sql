SELECT * EXCLUDE (table_name, data_type, is_high_missing) FROM {{profile_columns}} WHERE table_name = 'raw_orders'
