SELECT integration, integration_job, count(*) AS task_runs, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status IS NULL OR status NOT IN ('SUCCESS', 'FAILED')) AS other,
       count(*) FILTER (number_of_attempts > 1) AS retried,
       count(*) FILTER (number_of_attempts > 1 AND status = 'SUCCESS') / nullif(retried, 0) AS retry_success_rate,
       avg(date_diff('microsecond', created_at, started_at) / 1e6) FILTER (started_at >= created_at) AS mean_wait_seconds
FROM task_runs
GROUP BY integration, integration_job
