-- Uses: delivered_fields
WITH headers AS (
    SELECT file_path, col_no,
           replace(lower(nullif(trim(regexp_replace(field, '[ \t-\r\xA0\x{FEFF}]+', ' ', 'g'), ' '), '')),
                   'ñ', 'n') AS header
    FROM delivered_fields
    WHERE file_path LIKE 'registry/%' AND line_no = 1
), files AS (
    SELECT file_path, list(header ORDER BY col_no) AS headers,
           ['depreg', 'mupreg', 'mesreg', 'anoreg', 'depocu', 'mupocu', 'areag', 'sexo', 'diaocu', 'mesocu',
            'anoocu', 'edadif', 'perdif', 'puedif', 'ecidif', 'escodif', 'ciuodif', 'pnadif', 'dnadif', 'mnadif',
            'nacdif', 'predif', 'dredif', 'mredif', 'caudef', 'asist', 'ocur', 'cerdef', 'mredof'] AS expected
    FROM headers GROUP BY 1
), compared AS (
    SELECT file_path,
           list_sort([c FOR c IN expected IF NOT list_contains(headers, c)]) AS missing_columns,
           list_sort(list_distinct([c FOR c IN headers IF NOT list_contains(expected, c)])) AS extra_columns,
           [list_position(headers, c) FOR c IN expected IF list_contains(headers, c)] AS places
    FROM files
)
SELECT file_path, missing_columns, extra_columns, places = list_sort(places) AS in_order,
       len(missing_columns) = 0 AND len(extra_columns) = 0 AS passed_strict,
       len(extra_columns) = 0 AS passed_lenient
FROM compared
