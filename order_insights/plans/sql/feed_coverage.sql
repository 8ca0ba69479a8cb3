SELECT 'updates -> orders' AS relacao, count(*) FILTER (o.order_id IS NULL) AS orfaos,
       count(*) - count(DISTINCT [u.order_id]) AS linhas_filho_com_chave_repetida,
       count(*) AS total_linhas_filho
FROM order_updates u LEFT JOIN raw_orders o ON o.order_id = u.order_id
