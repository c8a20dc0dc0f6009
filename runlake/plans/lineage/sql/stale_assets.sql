-- with: links
WITH RECURSIVE named AS (
    SELECT *, {'account_id': account_id, 'name': operation_name} AS asset
    FROM operations WHERE account_id IS NOT NULL AND operation_name IS NOT NULL
),
assets AS (
    SELECT asset, max(completed_at) FILTER (operation_status = 'SUCCESS') AS built_at FROM named GROUP BY asset
),
needs AS (
    SELECT DISTINCT own.asset, other.asset AS needed
    FROM links JOIN named AS own USING (id) JOIN named AS other ON other.id = links.target
),
rests_on AS (
    SELECT asset, asset AS needed FROM assets
    UNION
    SELECT rests_on.asset, needs.needed FROM rests_on JOIN needs ON needs.asset = rests_on.needed
),
sources AS (
    SELECT rests_on.asset, needed AS source, built_at AS source_built_at
    FROM rests_on JOIN assets ON assets.asset = needed
    WHERE built_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rests_on.asset ORDER BY built_at DESC, needed <> rests_on.asset, needed) = 1
)
SELECT asset.account_id AS account_id, asset.name AS operation_name, built_at,
       CASE WHEN built_at IS NULL THEN 'never_built' WHEN source = asset THEN 'fresh' ELSE 'stale' END AS state,
       source.account_id AS source_account_id, source.name AS source_name, source_built_at,
       (epoch_us(source_built_at) - epoch_us(built_at)) / 1e6 AS behind_seconds
FROM assets LEFT JOIN sources USING (asset)
