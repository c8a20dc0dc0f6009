-- with: landed_pages, records, typed_records, typed_rows
SELECT response_id, pos, id AS pipeline_run_id, pipeline_id, run_status AS status, started_at, completed_at FROM run_rows
