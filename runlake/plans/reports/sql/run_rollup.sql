SELECT run.id, run.pipeline_id, run.run_status, tasks.*, work.*
FROM pipeline_runs AS run,
     LATERAL (SELECT count(*) AS task_runs, count(*) FILTER (status = 'FAILED') AS failed_task_runs,
                     count(DISTINCT integration) AS integrations
              FROM task_runs WHERE pipeline_run_id = run.id) AS tasks,
     LATERAL (SELECT count(*) AS operations, count(*) FILTER (operation_status = 'FAILED') AS failed_operations,
                     coalesce(sum(operation_duration) FILTER (isfinite(operation_duration) AND operation_duration >= 0), 0)
                         AS operation_seconds,
                     coalesce(sum(rows_affected) FILTER (rows_affected >= 0), 0) AS rows_affected
              FROM operations WHERE pipeline_run_id = run.id) AS work
