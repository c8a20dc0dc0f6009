WITH measured AS (
    SELECT pipeline_id, env_name, 'wait' AS measure, date_diff('microsecond', created_at, started_at) / 1e6 AS seconds FROM pipeline_runs
    UNION ALL
    SELECT pipeline_id, env_name, 'duration', date_diff('microsecond', started_at, completed_at) / 1e6 FROM pipeline_runs WHERE run_status = 'SUCCESS'
)
SELECT pipeline_id, env_name, measure, runs, sorted[(50 * runs + 99) // 100] AS p50, sorted[(90 * runs + 99) // 100] AS p90,
       sorted[(99 * runs + 99) // 100] AS p99, sorted[runs] AS max_seconds
FROM (SELECT pipeline_id, env_name, measure, count(*) AS runs, list(seconds ORDER BY seconds) AS sorted
      FROM measured WHERE seconds >= 0 GROUP BY ALL)
