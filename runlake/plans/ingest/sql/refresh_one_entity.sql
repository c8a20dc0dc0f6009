-- with: served_pages, records, typed_records, typed_rows
WITH winners AS (
    SELECT * FROM typed_records
    WHERE entity = 'task_runs' AND page = 1 AND per_page = 100 AND NOT rejected
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY account_id DESC, pos DESC) = 1
)
SELECT * FROM task_runs WHERE id NOT IN (SELECT id FROM winners)
UNION ALL
SELECT * EXCLUDE (response_id, pos), TIMESTAMP '2025-03-09' FROM task_run_rows SEMI JOIN winners USING (response_id, pos)
