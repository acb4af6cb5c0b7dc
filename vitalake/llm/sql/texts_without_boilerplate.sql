WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), judged AS (
    SELECT doc_id, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare,
           count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS pages,
           bare <> '' AND pages >= 3 AND 100 * pages > site_pages AS removed
    FROM lines
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT removed), '') AS text,
           count(*) AS n_lines, count(*) FILTER (WHERE removed) AS n_removed_lines
    FROM judged GROUP BY 1
)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
