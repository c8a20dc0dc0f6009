-- The ids that each operation lists, the links among them, and all that each operation reaches.
listed AS (
    SELECT DISTINCT id, element ->> '$' AS target
    FROM (SELECT id, unnest(json_extract(CASE WHEN json_valid(dependencies) THEN dependencies END, '$[*]')) AS element
          FROM operations)
    WHERE json_type(element) = 'VARCHAR'
),
links AS (SELECT * FROM listed WHERE target IN (SELECT id FROM operations)),
reaches AS (
    SELECT id, target FROM links
    UNION
    SELECT reaches.id, links.target FROM reaches JOIN links ON links.id = reaches.target
)
