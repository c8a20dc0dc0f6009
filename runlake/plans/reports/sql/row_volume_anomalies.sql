SELECT * EXCLUDE (earlier), list_sort(earlier)[4] AS baseline,
       CASE WHEN rows_affected > 5 * baseline THEN 'spike' WHEN 5 * rows_affected < baseline THEN 'drop' END AS kind
FROM (
    SELECT id, account_id, operation_name, started_at, rows_affected,
           list(rows_affected) OVER (
               PARTITION BY account_id, operation_name ORDER BY started_at, id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM operations
    WHERE operation_status = 'SUCCESS' AND rows_affected >= 0
      AND account_id IS NOT NULL AND operation_name IS NOT NULL AND started_at IS NOT NULL
)
WHERE len(earlier) = 7 AND kind IS NOT NULL
