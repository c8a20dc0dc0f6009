-- The three tables as one.
stored_rows AS (
    SELECT 'pipeline_runs' AS entity, *, run_status AS any_status FROM pipeline_runs
    UNION ALL BY NAME SELECT 'task_runs' AS entity, *, status AS any_status FROM task_runs
    UNION ALL BY NAME SELECT 'operations' AS entity, *, operation_status AS any_status FROM operations
),
entities AS (SELECT unnest(['pipeline_runs', 'task_runs', 'operations']) AS entity)
