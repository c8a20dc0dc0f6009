-- with: landed_pages, records, typed_records, stored_rows
WITH expected AS (
    SELECT refresh_id, entity, unnest(generate_series(1, greatest(max(page), 1)))::INTEGER AS page
    FROM (SELECT DISTINCT refresh_id, entities.entity FROM api_pages, entities)
    LEFT JOIN judged_pages USING (refresh_id, entity)
    GROUP BY refresh_id, entity
),
uncovered AS (
    SELECT refresh_id, entity, page, count(response_id) AS attempts,
           page - row_number() OVER (PARTITION BY refresh_id, entity ORDER BY page) AS stretch
    FROM expected LEFT JOIN judged_pages USING (refresh_id, entity, page)
    GROUP BY refresh_id, entity, page
    HAVING count(*) FILTER (NOT is_error AND NOT rejected) = 0
)
SELECT refresh_id, entity, min(page) AS first_page, max(page) AS last_page, sum(attempts)::BIGINT AS attempts
FROM uncovered
GROUP BY refresh_id, entity, stretch
