WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, line_no)
),
widespread AS (
    SELECT core, min(doc_id) AS first_doc_id
    FROM lines
    WHERE core <> ''
    GROUP BY core
    HAVING count(DISTINCT [source]) >= 5
),
cleaned AS (
    SELECT doc_id,
           count(*) FILTER (doc_id > first_doc_id) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no)
               FILTER (first_doc_id IS NULL OR doc_id = first_doc_id), '') AS text
    FROM lines LEFT JOIN widespread USING (core)
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
