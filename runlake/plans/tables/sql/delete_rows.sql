-- with: stored_rows
SELECT *
FROM (SELECT entity, id, if(entity = 'pipeline_runs', id, pipeline_run_id) AS pipeline_run_id, completed_at, loaded_at
      FROM stored_rows) AS kept
WHERE NOT EXISTS (
    SELECT 1 FROM pipeline_runs AS run WHERE run.id = kept.pipeline_run_id AND run.completed_at < TIMESTAMP '2025-02-01'
)
