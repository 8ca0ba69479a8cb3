SELECT row_number() OVER (ORDER BY ocorrencias DESC, "table", "column", "check")::INT AS error_rank, *
FROM {{validation_summary}}
QUALIFY error_rank <= 10
