SELECT count(*) AS pedidos, avg(promised_days) AS mean_days, stddev_samp(promised_days) AS std_days,
       min(promised_days) AS min_days, quantile_cont(promised_days, 0.25) AS p25,
       quantile_cont(promised_days, 0.5) AS p50, quantile_cont(promised_days, 0.75) AS p75,
       max(promised_days) AS max_days, count(*) FILTER (promised_days <= 0) AS nonpositive
FROM {{order_analysis_table}}
