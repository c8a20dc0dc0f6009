-- with: stored_rows
SELECT *, if(parent_id IS NULL, 'null', 'unknown') AS problem
FROM (
    SELECT entity, id, 'pipeline_run_id' AS column_name, pipeline_run_id AS parent_id
    FROM stored_rows AS child ANTI JOIN pipeline_runs AS parent ON parent.id = child.pipeline_run_id
    WHERE entity <> 'pipeline_runs'
    UNION ALL
    SELECT 'operations', id, 'task_run_id', task_run_id
    FROM operations AS child ANTI JOIN task_runs AS parent ON parent.id = child.task_run_id
)
