SELECT integration, time_bucket(INTERVAL 15 MINUTES, completed_at) - to_minutes(15 * quarters) AS period_start,
       count(*) AS operations, count(*) FILTER (operation_status = 'FAILED') AS failures,
       coalesce(sum(rows_affected) FILTER (rows_affected >= 0), 0) AS rows_affected
FROM operations, range(4) AS back(quarters)
WHERE completed_at IS NOT NULL
GROUP BY ALL
