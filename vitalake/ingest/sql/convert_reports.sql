-- Uses: block_rows, detect_report_header, tidy_cells
SELECT workbook, row_no, col_no, codigo, if(description = 'hombres', 'Hombres', 'Mujeres') AS sexo, banda,
       CASE WHEN coalesce(cell, '-') = '-' THEN 0 WHEN isfinite(try_cast(cell AS DOUBLE)) THEN
           try_cast(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
       END AS defunciones
FROM block_rows
JOIN detect_report_header USING (workbook)
LEFT JOIN tidy_cells USING (workbook, row_no, col_no)
WHERE description IN ('hombres', 'mujeres')
