-- with: links
WITH placed AS (
    SELECT operations.*, pipeline_id FROM operations JOIN pipeline_runs ON pipeline_runs.id = pipeline_run_id
)
SELECT own.pipeline_id, upstream.pipeline_id AS upstream_pipeline_id, count(*) AS links,
       count(DISTINCT own.pipeline_run_id) AS runs, count(DISTINCT upstream.operation_name) AS assets,
       max(own.started_at) AS last_used_at,
       max(epoch_us(own.started_at) - epoch_us(upstream.completed_at)) / 1e6 AS max_input_age_seconds
FROM links JOIN placed AS own USING (id) JOIN placed AS upstream ON upstream.id = links.target
WHERE own.pipeline_id <> upstream.pipeline_id
GROUP BY ALL
