-- The counts and the fixed rules that come before the trees.
-- Uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS first,
           unnest([words[i:i + 2] FOR i IN generate_series(1, len(words) - 2)]) AS triple
    FROM document_words
), repeated AS (
    FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, list_unique(flatten(list([first, first + 1, first + 2])))::BIGINT AS repeats FROM repeated GROUP BY 1
), split AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
