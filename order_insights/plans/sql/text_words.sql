-- The lower-cased words of the comments and city names.
SELECT column_name, word, count(*) AS occurrences, count(DISTINCT row_no) AS n_rows
FROM (SELECT column_name, row_no, unnest(regexp_extract_all(lower(value), '[\pL\pM\p{Nd}]+')) AS word
      FROM {{raw_cells}} WHERE regexp_matches(column_name, '^review_comment_|_city$'))
GROUP BY ALL
