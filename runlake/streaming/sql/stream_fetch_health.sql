-- with: landed_pages, records
SELECT entity, date_trunc('hour', fetched_at) AS hour_start, count(*) AS pages, count(*) FILTER (is_error) AS error_pages,
       error_pages / pages AS error_rate, sum(len(results))::BIGINT AS records
FROM opened_pages
GROUP BY entity, hour_start
