SELECT value AS spelling,
       first(value) OVER (PARTITION BY strip_accents(lower(trim(value, ' ')))
                          ORDER BY count(*) DESC, value) AS preferred_spelling,
       count(*) AS n_rows
FROM {{raw_cells}}
WHERE suffix(column_name, '_city') AND value IS NOT NULL
GROUP BY value
QUALIFY spelling <> preferred_spelling
