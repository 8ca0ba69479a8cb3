SELECT if(is_late = 1, 'Atrasado', 'No prazo') AS situacao,
       median(item_count) AS item_count, median(seller_count) AS seller_count,
       median(total_price) AS total_price, median(total_freight) AS total_freight
FROM {{order_analysis_table}}
GROUP BY situacao
