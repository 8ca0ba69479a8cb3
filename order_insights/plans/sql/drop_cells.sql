-- One value per record and header field of the files that can be loaded, and what number it is.
WITH fields AS {{drop_fields}},
records AS (SELECT DISTINCT drop_id, record_no FROM fields WHERE record_no >= 0)
SELECT drop_id, h.target_table, record_no, column_no, column_name, bound,
       if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, field) AS value,
       CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number,
       CASE WHEN number = floor(number) THEN try_cast(field AS BIGINT) END AS whole
FROM {{drop_headers}} h
JOIN records USING (drop_id)
LEFT JOIN fields USING (drop_id, record_no, column_no)
