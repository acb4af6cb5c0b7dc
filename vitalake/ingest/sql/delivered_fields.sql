-- Every CSV field of every non-empty delivered line, unquoted; an empty field is null.
WITH lines AS (
    SELECT file_path, line_no,
           if(file_path LIKE 'crosstab/%',
              regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
              regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)) AS fields
    FROM landing_lines
    WHERE line_text <> ''
)
SELECT file_path, line_no, col_no::INT AS col_no,
       nullif(if(regexp_full_match(written, '"([^"]|"")*"'), replace(written[2:-2], '""', '"'), written), '') AS field
FROM (SELECT file_path, line_no, generate_subscripts(fields, 1) - 1 AS col_no, unnest(fields) AS written FROM lines)
