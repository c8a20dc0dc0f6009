WITH trials AS (
    SELECT pipeline_id, "commit", count(*) AS trial_runs, min(created_at) AS first_tried_at
    FROM pipeline_runs
    WHERE pipeline_id IS NOT NULL AND "commit" IS NOT NULL AND created_at IS NOT NULL AND env_name <> 'prod'
    GROUP BY ALL
)
SELECT trials.*, run.id AS prod_run_id, created_at AS released_at, date_diff('microsecond', first_tried_at, created_at) / 1e6 AS lead_seconds
FROM trials
LEFT JOIN pipeline_runs AS run
  ON run.pipeline_id = trials.pipeline_id AND run."commit" = trials."commit"
 AND env_name = 'prod' AND run_status = 'SUCCESS' AND created_at >= first_tried_at
QUALIFY row_number() OVER (PARTITION BY trials.pipeline_id, trials."commit" ORDER BY created_at, run.id) = 1
