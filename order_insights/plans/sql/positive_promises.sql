SELECT order_id, promised_days, is_late FROM {{order_analysis_table}} WHERE promised_days > 0
