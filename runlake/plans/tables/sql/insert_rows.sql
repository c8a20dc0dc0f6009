SELECT * FROM pipeline_runs
UNION ALL
SELECT * REPLACE (coalesce(loaded_at, TIMESTAMP '2025-03-09') AS loaded_at)
FROM (SELECT DISTINCT * FROM run_imports)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM pipeline_runs)
QUALIFY count(*) OVER (PARTITION BY id) = 1
