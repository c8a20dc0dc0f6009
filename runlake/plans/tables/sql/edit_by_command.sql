WITH runs AS (
    SELECT * FROM pipeline_runs
    UNION ALL
    SELECT * REPLACE (coalesce(loaded_at, TIMESTAMP '2025-03-09') AS loaded_at)
    FROM (SELECT DISTINCT * FROM run_imports)
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM pipeline_runs)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
renamed AS (
    SELECT *, if(operation_status = 'SUCCESS', pipeline_run_id, id) AS new_id FROM operations
)
SELECT 'pipeline_runs' AS entity, id, run_status AS status, account_id,
       if("commit" IS NULL, 'No commit recorded', message) AS message, started_at, completed_at, loaded_at
FROM runs
UNION ALL
SELECT 'task_runs', id, status, account_id, message, started_at, completed_at, loaded_at
FROM task_runs
WHERE status IS DISTINCT FROM 'SKIPPED'
UNION ALL
SELECT 'operations', if((SELECT count(DISTINCT new_id) = count(*) FROM renamed), new_id, id), operation_status,
       account_id, message, if(completed_at < started_at, completed_at, started_at),
       if(completed_at < started_at, started_at, completed_at), loaded_at
FROM renamed
