SELECT op.id, coalesce(op.started_at, inserted_at)::DATE AS day, op.account_id, op.pipeline_run_id, task_run_id,
       operation_name, operation_type, operation_status, op.integration, operation_duration, rows_affected,
       task_name, task.status AS task_status, number_of_attempts, run.pipeline_id, pipeline_name, env_name, run_status, branch
FROM operations AS op
LEFT JOIN task_runs AS task ON task.id = op.task_run_id
LEFT JOIN pipeline_runs AS run ON run.id = op.pipeline_run_id
