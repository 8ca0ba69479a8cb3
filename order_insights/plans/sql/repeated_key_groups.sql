WITH keyed AS (
    SELECT table_name, row_no, list(value ORDER BY place) AS content,
           any_value(value) FILTER (place = 1) AS key_text,
           any_value(value) FILTER (column_name IN ('order_item_id', 'payment_sequential'))::BIGINT AS key_number
    FROM {{raw_cells}}
    WHERE table_name NOT IN ('raw_orders', 'raw_customers', 'raw_geolocation')
    GROUP BY table_name, row_no
)
SELECT table_name, key_text, key_number, count(*) - 1 AS extra_rows,
       count(DISTINCT content) AS variants, min(row_no) AS first_row_no
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
