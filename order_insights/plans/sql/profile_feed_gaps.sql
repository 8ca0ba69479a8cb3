SELECT 'order_updates' AS table_name, pattern, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT concat(*COLUMNS(*)) AS pattern
      FROM (SELECT (COLUMNS(* EXCLUDE (update_id, changed_at, received_at)) IS NULL)::INT FROM order_updates))
GROUP BY pattern
