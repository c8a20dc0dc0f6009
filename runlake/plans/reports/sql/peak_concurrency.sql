WITH timed AS (SELECT * FROM task_runs WHERE account_id IS NOT NULL AND started_at < completed_at),
starts AS (
    SELECT account_id, started_at,
           (SELECT count(*) FROM timed AS other
            WHERE other.account_id = task.account_id AND other.started_at <= task.started_at
              AND other.completed_at > task.started_at) AS under_way
    FROM timed AS task
)
SELECT account_id, started_at::DATE AS day, count(*) AS started, max(under_way) AS peak,
       first(started_at ORDER BY under_way DESC, started_at) AS peak_at
FROM starts
GROUP BY ALL
