SELECT row_number() OVER (ORDER BY taxa_atraso DESC, customer_state)::INT AS state_rank, *
FROM {{late_rate_by_state}}
QUALIFY state_rank <= 10
