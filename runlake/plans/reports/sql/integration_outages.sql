WITH bad_hours AS (
    SELECT integration, date_trunc('hour', started_at) AS hour, count(*) AS total,
           count(*) FILTER (status = 'FAILED') AS failed, list(account_id) FILTER (status = 'FAILED') AS failed_accounts
    FROM task_runs
    WHERE integration IS NOT NULL AND started_at IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    GROUP BY ALL
    HAVING failed >= 2 AND 2 * failed >= total
)
SELECT integration, min(hour) AS began_at, max(hour) + INTERVAL 1 HOUR AS ended_at, sum(total)::BIGINT AS task_runs,
       sum(failed)::BIGINT AS failures, list_unique(flatten(list(failed_accounts)))::BIGINT AS accounts
FROM (SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY integration ORDER BY hour) AS stretch FROM bad_hours)
GROUP BY integration, stretch
