-- Report cells without dot leaders, cleaned.
SELECT workbook, row_no, col_no,
       nullif(trim(regexp_replace(undotted, '[ \t-\r\xA0\x{FEFF}]+', ' ', 'g'), ' '), '') AS cell
FROM (SELECT *, regexp_replace(cell_text, '[.…]{2,}', '', 'g') AS undotted FROM report_cells)
