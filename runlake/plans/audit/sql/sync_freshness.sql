-- with: landed_pages, records
WITH marked AS (
    SELECT *, max(fetched_at) FILTER (NOT is_error) OVER (PARTITION BY account_id, entity) AS last_good_at,
           date_diff('microsecond', lag(fetched_at) OVER (PARTITION BY account_id, entity, is_error ORDER BY fetched_at), fetched_at) / 1e6 AS gap
    FROM opened_pages
)
SELECT account_id, entity, max(fetched_at) AS last_fetched_at, last_good_at,
       count(*) FILTER (last_good_at IS NULL OR fetched_at > last_good_at) AS errors_since,
       date_diff('microsecond', last_good_at, (SELECT max(fetched_at) FROM api_pages)) / 1e6 AS age_seconds,
       max(gap) FILTER (NOT is_error AND gap > 0) AS longest_gap_seconds
FROM marked
GROUP BY account_id, entity, last_good_at
