-- with: landed_pages, records, typed_records
SELECT refresh_id, count(*) AS pages, sum(records)::BIGINT AS records,
       count(*) FILTER (is_error) AS error_pages, count(*) FILTER (rejected) AS rejected_pages,
       (3 - count(DISTINCT entity))::INTEGER AS missing_entities,
       error_pages = 0 AND rejected_pages = 0 AND missing_entities = 0 AS passed, max(fetched_at) AS finished_at
FROM judged_pages
GROUP BY refresh_id
