-- with: landed_pages, records, typed_records
SELECT entity, column_name, loss, count(*) AS records, min(raw_value) AS example
FROM (
    SELECT entity, column_name, raw_value,
           kind = 'TIMESTAMP' AND len(raw_value) > 19 AND raw_value[-6] IN ('+', '-') AND raw_value[-5:] <> '00:00' AS offset_dropped,
           kind = 'TIMESTAMP' AND len(rtrim(regexp_extract(raw_value, '\.(\d+)', 1), '0')) > 6 AS fraction_cut,
           kind LIKE 'DECIMAL%' AND raw_value NOT ILIKE '%e%' AND trim(split_part(raw_value, '.', 2), '0') <> '' AS fraction_rounded
    FROM cells JOIN table_columns USING (entity, column_name)
    WHERE value IS NOT NULL
) UNPIVOT (applies FOR loss IN (offset_dropped, fraction_cut, fraction_rounded))
WHERE applies
GROUP BY ALL
