WITH marked AS (
    SELECT *, completed_at > lag(completed_at) OVER (PARTITION BY connection_id ORDER BY completed_at) + INTERVAL 30 MINUTES
               AS follows_a_pause
    FROM task_runs WHERE status = 'FAILED' AND connection_id IS NOT NULL AND completed_at IS NOT NULL
)
SELECT connection_id, min(completed_at) AS began_at, max(completed_at) AS ended_at, count(*) AS failures,
       count(DISTINCT pipeline_id) AS pipelines
FROM (SELECT *, count(*) FILTER (follows_a_pause) OVER (PARTITION BY connection_id ORDER BY completed_at) AS burst FROM marked)
GROUP BY connection_id, burst
