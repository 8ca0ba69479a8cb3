-- Every data cell of the nine raw tables as text, null where it is missing, with its declaration.
WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_orders)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_customers', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_customers)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_order_items', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_payments', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_payments)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_reviews', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_reviews)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_products', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_products)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_sellers', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_sellers)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_geolocation', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_geolocation)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL SELECT 'raw_category_translation', * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::TEXT FROM raw_category_translation)
        UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT * EXCLUDE (stored), if(kind = 'double' AND stored IN ('nan', '-nan'), NULL, stored) AS value,
       if(kind = 'string', NULL, try_cast(value AS DOUBLE)) AS number
FROM cells JOIN {{raw_columns}} USING (table_name, column_name)
