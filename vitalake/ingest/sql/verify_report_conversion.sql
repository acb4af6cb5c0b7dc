-- Uses: block_rows, tidy_cells, convert_reports
WITH numbers AS (
    SELECT workbook, row_no,
           try_cast(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS deaths
    FROM tidy_cells WHERE col_no >= 3 AND isfinite(deaths)
), reported AS (
    SELECT workbook, codigo, fsum(deaths) AS in_report
    FROM block_rows LEFT JOIN numbers USING (workbook, row_no)
    WHERE description LIKE 'hombres%' OR description LIKE 'mujeres%'
    GROUP BY ALL
), converted AS (
    SELECT workbook, codigo, fsum(defunciones) AS in_file FROM convert_reports GROUP BY ALL
)
SELECT workbook, codigo, trunc(coalesce(in_report, 0))::BIGINT AS report_total,
       trunc(coalesce(in_file, 0))::BIGINT AS converted_total,
       converted_total - report_total AS difference, difference = 0 AS matches,
       bool_and(matches) OVER (PARTITION BY workbook) AS workbook_ok
FROM reported FULL JOIN converted USING (workbook, codigo)
