-- The rows without a code whose nearest earlier boundary opened a block.
-- Uses: tidy_cells
WITH heads AS (
    SELECT workbook, row_no, max(cell) FILTER (WHERE col_no = 0) AS code,
           lower(max(cell) FILTER (WHERE col_no = 1)) AS description
    FROM tidy_cells WHERE row_no >= 6 GROUP BY ALL
), boundaries AS (
    SELECT workbook, row_no, code AS codigo,
           regexp_matches(lower(code), 'código|codigo|^(total|hombres|mujeres|\d{2,3}-\d{2,3})$') AS closes
    FROM heads
    WHERE closes OR regexp_replace(regexp_replace(code, '[A-Z]', 'L', 'g'), '\d', 'N', 'g')
        IN ('NNN', 'NNN y NNN', 'LNN', 'LNN-NN', 'LNN-LNN', 'N.NN', 'NNL')
)
SELECT heads.workbook, heads.row_no, codigo, description
FROM heads ASOF JOIN boundaries ON heads.workbook = boundaries.workbook AND heads.row_no >= boundaries.row_no
WHERE code IS NULL AND NOT closes
