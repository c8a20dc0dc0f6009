-- The record that a gated load keeps for each id.
winners AS (
    SELECT * FROM typed_records
    WHERE refresh_id IN (SELECT refresh_id FROM judged_pages GROUP BY refresh_id
                         HAVING count(DISTINCT entity) = 3 AND NOT bool_or(is_error OR rejected))
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY fetched_at DESC, page DESC, response_id DESC, pos DESC) = 1
)
