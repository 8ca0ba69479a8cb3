SELECT * FROM {{validate_all_tables}} WHERE "table" = 'raw_orders'
