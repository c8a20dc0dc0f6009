WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, env_name ORDER BY created_at DESC, id DESC) AS age
    FROM pipeline_runs WHERE pipeline_id IS NOT NULL AND created_at IS NOT NULL
),
marked AS (
    SELECT *, count(*) FILTER (run_status = 'SUCCESS') OVER (PARTITION BY pipeline_id, env_name ORDER BY age) AS later_successes
    FROM aged
)
SELECT pipeline_id, env_name, id AS run_id, pipeline_name, run_status, created_at,
       max(created_at) FILTER (run_status = 'SUCCESS') OVER deployment AS last_success_at,
       count(*) FILTER (run_status = 'FAILED' AND later_successes = 0) OVER deployment AS failures_since
FROM marked
WINDOW deployment AS (PARTITION BY pipeline_id, env_name)
QUALIFY age = 1
