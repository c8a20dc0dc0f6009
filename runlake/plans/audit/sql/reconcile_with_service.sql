-- with: served_pages, records, typed_records, stored_rows
WITH listed AS (
    SELECT account_id, entity, id, status FROM typed_records
    WHERE per_page = 100 AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, entity, id ORDER BY page DESC, pos DESC) = 1
),
listings AS (
    SELECT account_id, entity, count(*) FILTER (json IS NULL) AS failed_pages
    FROM source_pages SEMI JOIN entities USING (entity)
    WHERE per_page = 100
    GROUP BY ALL
)
SELECT account_id, entity, failed_pages, count(id) AS listed, count(id) - count(stored.id) AS missing,
       count(stored.id) FILTER (status IS NOT DISTINCT FROM any_status) AS same_status,
       count(stored.id) FILTER (status IS DISTINCT FROM any_status) AS other_status
FROM listings
LEFT JOIN listed USING (account_id, entity)
LEFT JOIN (SELECT entity, id, any_status FROM stored_rows) AS stored USING (entity, id)
GROUP BY account_id, entity, failed_pages
