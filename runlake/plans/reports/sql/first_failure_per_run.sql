WITH task AS (
    SELECT *, count(*) OVER (PARTITION BY pipeline_run_id) AS failures FROM task_runs
    WHERE status = 'FAILED'
    QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY completed_at NULLS LAST, id) = 1
),
operation AS (
    SELECT * FROM operations
    WHERE operation_status = 'FAILED'
    QUALIFY row_number() OVER (PARTITION BY task_run_id ORDER BY completed_at NULLS LAST, id) = 1
)
SELECT run.id AS run_id, run.pipeline_id, coalesce(failures, 0) AS failed_task_runs, task.id AS task_run_id, task_name,
       task.integration, operation.id AS operation_id, operation_name,
       coalesce(operation.message, task.message, run.message) AS message
FROM pipeline_runs AS run
LEFT JOIN task ON task.pipeline_run_id = run.id
LEFT JOIN operation ON operation.task_run_id = task.id
WHERE run_status = 'FAILED'
