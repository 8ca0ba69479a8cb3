SELECT * FROM {{late_rate_by_seller}} ORDER BY missed_limit DESC, seller_id
