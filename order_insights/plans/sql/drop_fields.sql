-- Every field of the delivered files that keep the quoting rules; the header is record -1.
WITH texts AS (
    SELECT drop_id, target_table, regexp_replace(csv_text, '^\x{feff}', '') || chr(13) || chr(10) AS text
    FROM csv_drops
),
tokenised AS (
    SELECT *, regexp_extract_all(text, '("(?:[^"]|"")*"|[^",\n]*?)(,|\r?\n)') AS tokens FROM texts
),
tokens AS (
    SELECT drop_id, target_table, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
    FROM tokenised
    WHERE array_to_string(tokens, '') = text
),
lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (NOT suffix(token, ','))
               OVER (PARTITION BY drop_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
),
filled AS (SELECT * FROM lines QUALIFY written <> '' OR count(*) OVER (PARTITION BY drop_id, line) > 1)
SELECT drop_id, target_table, dense_rank() OVER (PARTITION BY drop_id ORDER BY line) - 2 AS record_no,
       (row_number() OVER (PARTITION BY drop_id, line ORDER BY n) - 1)::INT AS column_no,
       if(prefix(written, '"'), replace(written[2:-2], '""', '"'), written) AS field
FROM filled
