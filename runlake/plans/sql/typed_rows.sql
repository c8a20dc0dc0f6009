-- Every record as a row of its table, without loaded_at.
run_rows AS (
    SELECT response_id, pos, id, fields['pipeline_id'] AS pipeline_id, fields['pipeline_name'] AS pipeline_name,
           fields['account_id'] AS account_id, fields['env_id'] AS env_id, fields['env_name'] AS env_name,
           status AS run_status, fields['message'] AS message,
           fields['created_at']::TIMESTAMP AS created_at, fields['updated_at']::TIMESTAMP AS updated_at,
           fields['completed_at']::TIMESTAMP AS completed_at, fields['started_at']::TIMESTAMP AS started_at,
           fields['branch'] AS branch, fields['commit'] AS "commit",
           fields['pipeline_version_number']::DECIMAL(38, 0) AS pipeline_version_number
    FROM typed_records WHERE entity = 'pipeline_runs'
),
task_run_rows AS (
    SELECT response_id, pos, id, fields['pipeline_run_id'] AS pipeline_run_id, fields['task_name'] AS task_name,
           fields['task_id'] AS task_id, fields['account_id'] AS account_id, fields['pipeline_id'] AS pipeline_id,
           fields['integration'] AS integration, fields['integration_job'] AS integration_job, status,
           fields['message'] AS message, fields['external_status'] AS external_status,
           fields['external_message'] AS external_message, fields['platform_link'] AS platform_link,
           fields['task_parameters'] AS task_parameters, fields['run_parameters'] AS run_parameters,
           fields['connection_id'] AS connection_id, fields['number_of_attempts']::DECIMAL(38, 0) AS number_of_attempts,
           fields['created_at']::TIMESTAMP AS created_at, fields['updated_at']::TIMESTAMP AS updated_at,
           fields['completed_at']::TIMESTAMP AS completed_at, fields['started_at']::TIMESTAMP AS started_at
    FROM typed_records WHERE entity = 'task_runs'
),
operation_rows AS (
    SELECT response_id, pos, id, fields['account_id'] AS account_id, fields['pipeline_run_id'] AS pipeline_run_id,
           fields['task_run_id'] AS task_run_id, fields['inserted_at']::TIMESTAMP AS inserted_at,
           fields['message'] AS message, fields['operation_name'] AS operation_name, status AS operation_status,
           fields['operation_type'] AS operation_type, fields['external_status'] AS external_status,
           fields['external_detail'] AS external_detail, fields['external_id'] AS external_id,
           fields['integration'] AS integration, fields['integration_job'] AS integration_job,
           fields['started_at']::TIMESTAMP AS started_at, fields['completed_at']::TIMESTAMP AS completed_at,
           fields['dependencies'] AS dependencies, fields['operation_duration']::DOUBLE AS operation_duration,
           fields['rows_affected']::DECIMAL(38, 0) AS rows_affected
    FROM typed_records WHERE entity = 'operations'
)
