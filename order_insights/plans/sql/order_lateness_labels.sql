SELECT order_id, is_late, if(is_late = 1, 'Atrasado', 'No prazo') AS situacao FROM {{labeled_orders}}
