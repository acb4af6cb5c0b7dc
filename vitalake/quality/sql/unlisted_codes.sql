-- Uses: coded_cells, fill_block_dictionary
SELECT source_column AS column_name, codigo AS value, count(*) AS row_count,
       min(anio) AS first_file_year, max(anio) AS last_file_year
FROM coded_cells
ANTI JOIN (SELECT variable, codigo FROM fill_block_dictionary
           UNION SELECT variable, etiqueta FROM fill_block_dictionary) USING (variable, codigo)
WHERE codigo NOT IN ('Ignorado', 'Desconocido', 'No Especificado')
GROUP BY ALL
