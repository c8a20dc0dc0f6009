WITH gaps AS (
    SELECT pipeline_id, env_name, lag(created_at) OVER (PARTITION BY pipeline_id, env_name ORDER BY created_at) AS gap_start,
           created_at AS gap_end, date_diff('microsecond', gap_start, gap_end) AS gap
    FROM (SELECT DISTINCT pipeline_id, env_name, created_at FROM pipeline_runs
          WHERE pipeline_id IS NOT NULL AND created_at IS NOT NULL)
)
SELECT pipeline_id, env_name, gap_start, gap_end, gap / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM (SELECT *, count(gap) OVER deployment AS n, quantile_disc(gap, 0.5) OVER deployment AS usual
      FROM gaps WINDOW deployment AS (PARTITION BY pipeline_id, env_name))
WHERE n >= 5 AND 2 * gap > 5 * usual
