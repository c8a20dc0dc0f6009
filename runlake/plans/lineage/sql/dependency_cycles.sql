-- with: links
SELECT op.id, pipeline_run_id, min(there.target) AS group_id, count(*) AS group_size
FROM operations AS op
JOIN reaches AS there ON there.id = op.id
JOIN reaches AS back ON back.id = there.target AND back.target = op.id
GROUP BY ALL
