-- Each document's words, as written and with A-Z lower-cased.
SELECT doc_id, source, coalesce(text, '') AS body,
       regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
       [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR word IN words] AS lowered
FROM documents
