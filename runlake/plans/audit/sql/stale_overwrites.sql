-- with: landed_pages, records, typed_records, last_fetched, stored_rows
WITH newest AS (
    SELECT entity, id, max(updated_at) AS newest_updated_at
    FROM (SELECT entity, id, updated_at FROM stored_rows
          UNION ALL SELECT entity, id, fields['updated_at']::TIMESTAMP FROM typed_records WHERE NOT rejected)
    GROUP BY ALL
)
SELECT entity, id, response_id, status AS kept_status, fields['updated_at']::TIMESTAMP AS kept_updated_at,
       newest_updated_at, date_diff('microsecond', kept_updated_at, newest_updated_at) / 1e6 AS seconds_behind
FROM winners JOIN newest USING (entity, id)
WHERE kept_updated_at < newest_updated_at
