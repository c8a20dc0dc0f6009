-- with: links
WITH RECURSIVE unblocked AS (
    SELECT id FROM operations EXCEPT SELECT id FROM reaches WHERE target IN (SELECT id FROM reaches WHERE id = target)
),
chains AS (
    SELECT id, 0 AS length FROM unblocked
    UNION
    SELECT links.id, length + 1 FROM chains JOIN links ON links.target = chains.id JOIN unblocked ON unblocked.id = links.id
)
SELECT id, (SELECT count(*) FROM links WHERE links.id = op.id)::INTEGER AS links,
       (SELECT max(length) FROM chains WHERE chains.id = op.id) AS depth
FROM operations AS op
