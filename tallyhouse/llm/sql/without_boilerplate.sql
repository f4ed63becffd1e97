WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM numbered
), boilerplate AS (
    SELECT trimmed, true AS is_cut FROM lines WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
)
SELECT doc_id,
       count(line) AS n_lines,
       count(is_cut) AS n_removed,
       CASE WHEN n_lines > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_cut IS NULL), '')
       END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN boilerplate USING (trimmed)
GROUP BY doc_id
