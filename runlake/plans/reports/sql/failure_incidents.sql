WITH decided AS (
    SELECT *, row_number() OVER history AS place, lead(id) OVER history AS next_id, lead(created_at) OVER history AS next_at,
           row_number() OVER (PARTITION BY pipeline_id, env_name, run_status ORDER BY created_at, id) AS place_in_status
    FROM pipeline_runs
    WHERE pipeline_id IS NOT NULL AND created_at IS NOT NULL AND run_status IN ('SUCCESS', 'FAILED')
    WINDOW history AS (PARTITION BY pipeline_id, env_name ORDER BY created_at, id)
)
SELECT first(id ORDER BY place) AS first_run_id, pipeline_id, env_name, min(created_at) AS began_at, count(*) AS failed_runs,
       last(next_id ORDER BY place) AS recovery_run_id, last(next_at ORDER BY place) AS recovered_at,
       date_diff('microsecond', began_at, recovered_at) / 1e6 AS recovery_seconds
FROM decided
WHERE run_status = 'FAILED'
GROUP BY pipeline_id, env_name, place - place_in_status
