-- with: landed_pages, records, typed_records, last_fetched, typed_rows
SELECT * FROM pipeline_runs WHERE id NOT IN (SELECT id FROM winners WHERE entity = 'pipeline_runs')
UNION ALL
SELECT * EXCLUDE (response_id, pos), TIMESTAMP '2025-03-09' FROM run_rows SEMI JOIN winners USING (response_id, pos)
