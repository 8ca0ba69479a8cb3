SELECT *, (SELECT count(*) FROM {{repeat_customers}}) AS repeat_customers
FROM {{key_uniqueness}} POSITIONAL JOIN {{fanout_stats}}
