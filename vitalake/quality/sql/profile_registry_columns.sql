WITH cells AS (
    SELECT anio, column_name, cell,
           nullif(trim(regexp_replace(cell, '[ \t-\r\xA0\x{FEFF}]+', ' ', 'g'), ' '), '') AS cleaned
    FROM registry_deaths UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (anio, source_file, ingestion_ts))))
)
SELECT anio, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(cleaned) AS blank_count,
       count(*) FILTER (WHERE cleaned IN ('Ignorado', 'Desconocido', 'No Especificado')) AS unknown_count,
       max(length(cell))::INT AS max_length, count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY ALL
