SELECT task_id, count(*) AS task_runs, count(previous) AS pairs, count(*) FILTER (previous <> status) AS flips,
       count(*) FILTER (status = 'SUCCESS' AND number_of_attempts > 1) AS retried_successes,
       flips / nullif(pairs, 0) AS flip_rate
FROM (
    SELECT task.*, lag(status) OVER (PARTITION BY task_id, "commit" ORDER BY task.created_at, task.id) AS previous
    FROM task_runs AS task JOIN pipeline_runs AS run ON run.id = task.pipeline_run_id
    WHERE task_id IS NOT NULL AND task.created_at IS NOT NULL AND "commit" IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
)
GROUP BY task_id
HAVING flips > 0 OR retried_successes > 0
