SELECT * FROM {{labeled_orders}}
