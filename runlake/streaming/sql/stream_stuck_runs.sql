-- with: landed_pages, records, typed_records, last_fetched
SELECT id, fields['pipeline_id'] AS pipeline_id, status AS run_status, fields['created_at']::TIMESTAMP AS created_at,
       fetched_at AS last_seen_at, date_diff('microsecond', created_at, now) / 1e6 AS open_seconds
FROM winners, (SELECT max(fetched_at) AS now FROM api_pages WHERE entity = 'pipeline_runs')
WHERE entity = 'pipeline_runs' AND status IN ('RUNNING', 'QUEUED') AND created_at < now - INTERVAL 6 HOURS
