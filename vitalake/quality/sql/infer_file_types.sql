-- Uses: delivered_fields
WITH fields AS (
    FROM delivered_fields WHERE file_path LIKE 'registry/%' OR file_path LIKE 'estimates/%'
), cells AS (
    SELECT file_path, col_no, field AS cell,
           try_cast(regexp_extract(field, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS whole,
           try_cast(regexp_extract(field, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS parsed
    FROM fields WHERE line_no > 1 AND trim(field, ' ') <> ''
)
SELECT file_path, col_no,
       lower(trim(regexp_replace(coalesce(field, ''), '[^A-Za-z0-9]+', '_', 'g'), '_')) AS column_name,
       count(cell) AS filled,
       CASE WHEN filled = 0 THEN 'string' WHEN count(whole) = filled THEN 'bigint'
            WHEN count(*) FILTER (WHERE isfinite(parsed)) = filled THEN 'double' ELSE 'string' END AS inferred_type
FROM (FROM fields WHERE line_no = 1) LEFT JOIN cells USING (file_path, col_no)
GROUP BY 1, 2, 3
