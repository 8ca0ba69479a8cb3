SELECT nonpositive FROM {{promised_days_describe}}
