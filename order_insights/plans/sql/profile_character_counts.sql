SELECT column_name, unicode(letter) AS code_point, count(*) AS occurrences,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM (SELECT column_name, unnest(regexp_extract_all(value, '(?s).')) AS letter
      FROM {{raw_cells}} WHERE regexp_matches(column_name, '^review_comment_|_city$'))
GROUP BY column_name, code_point
