-- with: served_pages, records, typed_records
SELECT account_id, pos, id, fields['task_name'] AS task_name, status, fields['started_at']::TIMESTAMP AS started_at
FROM typed_records
WHERE entity = 'task_runs' AND page = 2 AND per_page = 50
