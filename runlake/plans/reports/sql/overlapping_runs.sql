WITH timed AS (SELECT * FROM pipeline_runs WHERE started_at < completed_at)
SELECT run.id, run.pipeline_id, run.env_name, run.started_at, count(*) AS overlapping,
       count(*) FILTER ((other.started_at, other.id) < (run.started_at, run.id)) AS already_running
FROM timed AS run
JOIN timed AS other
  ON other.pipeline_id = run.pipeline_id AND other.env_name IS NOT DISTINCT FROM run.env_name AND other.id <> run.id
 AND other.started_at < run.completed_at AND run.started_at < other.completed_at
GROUP BY ALL
