SELECT account_id, integration,
       (row_number() OVER (PARTITION BY account_id, integration ORDER BY operation_duration DESC, id))::INTEGER AS place,
       id, operation_name, pipeline_run_id, operation_duration,
       operation_duration / sum(operation_duration) OVER (PARTITION BY account_id, integration) AS time_share
FROM operations
WHERE isfinite(operation_duration) AND operation_duration > 0
QUALIFY place <= 10
