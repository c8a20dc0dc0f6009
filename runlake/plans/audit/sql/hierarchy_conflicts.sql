SELECT * FROM (
    SELECT 'task_runs' AS entity, child.id, 'pipeline_runs' AS parent_entity,
           unnest(['account_id', 'pipeline_id']) AS column_name, parent.id AS parent_id,
           unnest([child.account_id, child.pipeline_id]) AS child_value,
           unnest([parent.account_id, parent.pipeline_id]) AS parent_value
    FROM task_runs AS child JOIN pipeline_runs AS parent ON parent.id = child.pipeline_run_id
    UNION ALL
    SELECT 'operations', child.id, 'pipeline_runs', 'account_id', parent.id, child.account_id, parent.account_id
    FROM operations AS child JOIN pipeline_runs AS parent ON parent.id = child.pipeline_run_id
    UNION ALL
    SELECT 'operations', child.id, 'task_runs',
           unnest(['account_id', 'pipeline_run_id', 'integration', 'integration_job']), parent.id,
           unnest([child.account_id, child.pipeline_run_id, child.integration, child.integration_job]),
           unnest([parent.account_id, parent.pipeline_run_id, parent.integration, parent.integration_job])
    FROM operations AS child JOIN task_runs AS parent ON parent.id = child.task_run_id
)
WHERE child_value <> parent_value
