-- with: landed_pages, records, typed_records, last_fetched
SELECT run.id AS run_id, run.status AS run_status, count(task.id) AS task_runs,
       count(*) FILTER (task.status = 'SUCCESS') AS succeeded, count(*) FILTER (task.status = 'FAILED') AS failed,
       count(*) FILTER (task.status IN ('RUNNING', 'QUEUED')) AS unfinished
FROM winners AS run
LEFT JOIN winners AS task ON task.entity = 'task_runs' AND task.fields['pipeline_run_id'] = run.id
WHERE run.entity = 'pipeline_runs'
GROUP BY ALL
