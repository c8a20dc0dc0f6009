WITH pairs AS (
    SELECT id, task_id, settings, lag(id) OVER history AS previous_id, lag(settings) OVER history AS previous
    FROM (SELECT *, CASE WHEN json_valid(task_parameters) THEN task_parameters::JSON END AS settings FROM task_runs)
    WHERE task_id IS NOT NULL AND created_at IS NOT NULL AND json_type(settings) = 'OBJECT'
    WINDOW history AS (PARTITION BY task_id ORDER BY created_at, id)
),
earlier AS (
    SELECT pairs.id, key AS json_key, json_normalize(value)::VARCHAR AS old_value FROM pairs, json_each(previous)
),
later AS (
    SELECT pairs.id, key AS json_key, json_normalize(value)::VARCHAR AS new_value FROM pairs, json_each(settings)
)
SELECT id, json_key, task_id, previous_id,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       old_value, new_value
FROM earlier FULL JOIN later USING (id, json_key) JOIN pairs USING (id)
WHERE previous_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
