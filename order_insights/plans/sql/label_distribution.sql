SELECT is_late, situacao, count(*) AS pedidos,
       round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS percentual
FROM {{order_lateness_labels}}
GROUP BY is_late, situacao
