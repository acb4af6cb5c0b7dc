-- Each entry belongs to the nearest block start at or before it.
WITH content AS (
    SELECT *
    FROM (SELECT line_no, trim(coalesce(COLUMNS('^c[012]$'), ''), ' ')
          FROM dictionary_lines WHERE source_file = 'variables.csv') AS cells(line_no, c0, c1, c2)
    WHERE c0 NOT IN ('Valor', 'Valores de las variables defunciones') AND c1 <> 'Código'
)
SELECT starts.c0 AS variable, entries.c1 AS codigo, arg_max(entries.c2, entries.line_no) AS etiqueta
FROM content AS entries
ASOF JOIN (FROM content WHERE c0 <> '') AS starts ON entries.line_no >= starts.line_no
WHERE entries.c1 <> '' AND entries.c2 <> ''
GROUP BY ALL
