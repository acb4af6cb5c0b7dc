-- The exact similarity of all documents that share a shingle, and the closure of their links.
-- Uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(lowered[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(lowered) - 4, 1))]) AS shingle
    FROM document_words WHERE len(lowered) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM document_words LEFT JOIN shingles USING (doc_id) GROUP BY 1
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT ours.doc_id, theirs.doc_id AS other
    FROM sized AS ours JOIN sized AS theirs USING (shingle)
    GROUP BY 1, 2
    HAVING 100 * count(*) >= 85 * (min(ours.n_shingles) + min(theirs.n_shingles) - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY 1, 2
