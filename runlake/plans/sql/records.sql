-- The elements of each page's results array.
opened_pages AS (
    SELECT *,
           json IS NULL OR coalesce(json_type(json, '$.error'), 'NULL') <> 'NULL' AS is_error,
           CASE WHEN json_type(json, '$.results') = 'ARRAY' THEN json_extract(json, '$.results[*]') ELSE [] END AS results
    FROM source_pages
),
records AS (
    SELECT COLUMNS(lambda name: name NOT IN ('body', 'json', 'results')),
           (generate_subscripts(results, 1) - 1)::INTEGER AS pos, unnest(results) AS record
    FROM opened_pages
)
