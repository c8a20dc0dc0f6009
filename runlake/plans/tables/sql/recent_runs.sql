SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS row_no, * FROM pipeline_runs ORDER BY row_no
