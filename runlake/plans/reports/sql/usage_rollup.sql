SELECT (3 - grouping(account_id) - grouping(integration) - grouping(month))::INTEGER AS level, account_id, integration, month,
       count(*) AS operations, count(DISTINCT pipeline_run_id) AS runs,
       coalesce(sum(operation_duration) FILTER (isfinite(operation_duration) AND operation_duration >= 0), 0) AS operation_seconds,
       coalesce(sum(rows_affected) FILTER (rows_affected >= 0), 0) AS rows_affected
FROM (SELECT *, date_trunc('month', started_at)::DATE AS month FROM operations)
GROUP BY ROLLUP (account_id, integration, month)
