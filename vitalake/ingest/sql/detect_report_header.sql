-- Uses: tidy_cells
WITH labels AS (
    SELECT workbook, row_no, col_no, regexp_replace(cell, ' *[-–] *', '', 'g') AS banda,
           regexp_full_match(banda, '\d|\d+ *a *\d+') OR lower(banda) = 'menores de 1' AS scores
    FROM tidy_cells WHERE row_no IN (4, 5) AND col_no >= 3
), winners AS (
    SELECT workbook, if(count(*) FILTER (WHERE scores AND row_no = 4)
                        > count(*) FILTER (WHERE scores AND row_no = 5), 4, 5) AS row_no
    FROM labels GROUP BY 1
)
SELECT workbook, col_no, row_no AS header_row, banda
FROM labels JOIN winners USING (workbook, row_no)
WHERE lower(banda) NOT IN ('', 'total', 'grupos de edad')
