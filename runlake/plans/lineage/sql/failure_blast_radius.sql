-- with: links
WITH RECURSIVE downstream(source, id, hops) USING KEY (source, id) AS (
    SELECT id, id, 0 FROM operations WHERE operation_status = 'FAILED'
    UNION ALL
    SELECT DISTINCT frontier.source, links.id, frontier.hops + 1
    FROM downstream AS frontier JOIN links ON links.target = frontier.id
    ANTI JOIN recurring.downstream AS seen ON seen.source = frontier.source AND seen.id = links.id
)
SELECT source AS id, failed.operation_name, count(*) - 1 AS downstream_operations,
       count(DISTINCT op.pipeline_run_id) FILTER (hops > 0) AS downstream_runs, max(hops) AS max_hops
FROM downstream JOIN operations AS op USING (id) JOIN operations AS failed ON failed.id = source
GROUP BY source, failed.operation_name
