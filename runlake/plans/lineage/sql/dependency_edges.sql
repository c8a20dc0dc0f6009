-- with: links
SELECT op.id AS operation_id, target AS depends_on, upstream.id IS NOT NULL AS resolved,
       upstream.operation_status AS upstream_status, op.pipeline_run_id = upstream.pipeline_run_id AS same_run,
       date_diff('microsecond', upstream.completed_at, op.started_at) / 1e6 AS wait_seconds
FROM listed JOIN operations AS op USING (id) LEFT JOIN operations AS upstream ON upstream.id = target
