-- with: landed_pages, records, typed_records
WITH states AS (
    SELECT id, status, fetched_at, page, response_id, pos FROM typed_records WHERE entity = 'task_runs' AND NOT rejected
    UNION ALL BY NAME SELECT id, status FROM task_runs
),
day_ends AS (
    SELECT day, status
    FROM (SELECT DISTINCT fetched_at::DATE AS day FROM api_pages WHERE entity = 'task_runs')
    JOIN states ON fetched_at IS NULL OR fetched_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY fetched_at DESC NULLS LAST, page DESC, response_id DESC, pos DESC) = 1
)
SELECT day, status, count(*) AS task_runs FROM day_ends GROUP BY ALL
