-- with: links
WITH RECURSIVE neighbours AS (SELECT id, target FROM links UNION ALL SELECT target, id FROM links),
connected AS (
    SELECT id, id AS origin FROM operations AS op
    WHERE NOT EXISTS (SELECT 1 FROM neighbours WHERE neighbours.id = op.id AND target < op.id)
    UNION
    SELECT target, origin FROM connected JOIN neighbours USING (id) WHERE origin < target
)
SELECT id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM connected
GROUP BY id
