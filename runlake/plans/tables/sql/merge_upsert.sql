SELECT * FROM pipeline_runs ANTI JOIN run_imports USING (id)
UNION ALL
(SELECT DISTINCT ON (id) * REPLACE (TIMESTAMP '2025-03-09' AS loaded_at)
 FROM run_imports
 WHERE id IS NOT NULL
 ORDER BY updated_at DESC NULLS LAST, COLUMNS(* EXCLUDE (loaded_at)) DESC NULLS LAST)
