-- with: served_pages, records, stored_rows
-- Everything that the recording holds, with no rule for when to stop asking.
WITH pages AS (
    SELECT account_id, entity, page, coalesce(len(results), 0) AS found,
           coalesce(NOT is_error AND json_type(json, '$.results') = 'ARRAY', false) AS is_listed
    FROM (SELECT DISTINCT account_id, entities.entity, 100 AS per_page, number::INTEGER AS page
          FROM service_replies, entities, range(1, (SELECT max(page) + 2 FROM service_replies)) AS numbers(number))
    LEFT JOIN opened_pages USING (account_id, entity, per_page, page)
)
SELECT account_id, entity, 100 AS per_page, sum(found)::BIGINT AS records, count(*) FILTER (found > 0) AS filled_pages,
       max(page) FILTER (found > 0) AS last_filled_page, min(page) FILTER (is_listed AND found = 0) AS first_empty_page,
       coalesce(first_empty_page < min(page) FILTER (NOT is_listed), false) AS complete,
       CASE WHEN NOT complete THEN min(page) FILTER (NOT is_listed) END AS next_page
FROM pages
GROUP BY account_id, entity
