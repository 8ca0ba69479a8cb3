SELECT is_late, count(*) AS pedidos FROM {{labeled_orders}} GROUP BY is_late
