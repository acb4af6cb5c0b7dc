-- The yardstick of the language model. The empty word stands for the end of a text.
-- Uses: document_words
WITH RECURSIVE checksums AS (
    -- CRC-32 of the id's digits, one bit per step.
    SELECT doc_id, 0 AS step, 4294967295 AS state FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
           xor(state >> 1, 3988292384 * (xor(state, ascii((doc_id::TEXT)[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::TEXT)
), folds AS (
    SELECT doc_id, xor(arg_max(state, step), 4294967295) % 10 = 0 AS held_out FROM checksums GROUP BY 1
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lowered, '')) AS token FROM document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY 1
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       fsum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token)
GROUP BY ALL
