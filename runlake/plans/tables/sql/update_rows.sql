WITH abandoned AS (SELECT * FROM task_runs WHERE status IN ('RUNNING', 'QUEUED') AND updated_at < TIMESTAMP '2025-02-22')
SELECT * FROM task_runs ANTI JOIN abandoned USING (id)
UNION ALL
SELECT * REPLACE ('CANCELLED' AS status, abandoned.updated_at AS completed_at, TIMESTAMP '2025-03-09' AS updated_at)
FROM abandoned
