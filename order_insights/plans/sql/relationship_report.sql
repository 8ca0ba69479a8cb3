SELECT relacao, count(row_no) FILTER (NOT has_parent) AS orfaos,
       count(row_no) - count(DISTINCT [child_key]) FILTER (row_no IS NOT NULL) AS linhas_filho_com_chave_repetida,
       count(row_no) AS total_linhas_filho
FROM {{foreign_keys}}
GROUP BY relacao
