WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
contents AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 8 AS is_boilerplate FROM contents GROUP BY content
),
cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT is_boilerplate), '') AS text,
           count(*) AS n_lines,
           count(*) FILTER (WHERE is_boilerplate) AS n_removed
    FROM contents JOIN spread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
