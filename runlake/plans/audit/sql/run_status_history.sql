-- with: landed_pages, records, typed_records
WITH sightings AS (
    SELECT id, status, fetched_at, row_number() OVER fetch_order AS place,
           lag(id) OVER fetch_order IS NULL OR lag(status) OVER fetch_order IS DISTINCT FROM status AS is_change
    FROM typed_records
    WHERE entity = 'pipeline_runs' AND NOT rejected
    WINDOW fetch_order AS (PARTITION BY id ORDER BY fetched_at, page, response_id, pos)
)
SELECT id, seq, status AS run_status, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY seq) AS valid_to, count(*) AS sightings
FROM (SELECT *, (count(*) FILTER (is_change) OVER (PARTITION BY id ORDER BY place))::INTEGER AS seq FROM sightings)
GROUP BY id, seq, status
