-- The record that a load keeps for each id.
winners AS (
    SELECT * FROM typed_records
    WHERE NOT rejected
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY fetched_at DESC, page DESC, response_id DESC, pos DESC) = 1
)
