SELECT *, lag(pipeline_version_number) OVER versions AS previous_version,
       lag(failure_rate) OVER versions AS previous_failure_rate,
       mean_seconds / nullif(lag(mean_seconds) OVER versions, 0) AS duration_ratio
FROM (
    SELECT pipeline_id, env_name, pipeline_version_number, count(*) AS runs,
           count(*) FILTER (run_status = 'FAILED') / count(*) AS failure_rate,
           avg(date_diff('microsecond', started_at, completed_at) / 1e6) FILTER (run_status = 'SUCCESS' AND completed_at >= started_at) AS mean_seconds
    FROM pipeline_runs
    WHERE pipeline_id IS NOT NULL AND pipeline_version_number IS NOT NULL AND run_status IN ('SUCCESS', 'FAILED')
    GROUP BY ALL
)
WINDOW versions AS (PARTITION BY pipeline_id, env_name ORDER BY pipeline_version_number)
