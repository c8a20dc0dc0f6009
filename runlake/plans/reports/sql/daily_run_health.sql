SELECT *, succeeded / nullif(succeeded + failed, 0) AS success_rate,
       sum(succeeded) OVER week / nullif(sum(succeeded + failed) OVER week, 0) AS success_rate_7d
FROM (
    SELECT pipeline_id, env_name, created_at::DATE AS day, count(*) AS runs,
           count(*) FILTER (run_status = 'SUCCESS') AS succeeded, count(*) FILTER (run_status = 'FAILED') AS failed
    FROM pipeline_runs WHERE created_at IS NOT NULL GROUP BY ALL
)
WINDOW week AS (PARTITION BY pipeline_id, env_name ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
