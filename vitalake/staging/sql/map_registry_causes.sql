-- Uses: build_range_crosswalk
WITH codes AS (
    SELECT caudef, nullif(regexp_extract(upper(trim(caudef, ' ')), '^[A-Z]\d\d[0-9A-Z]?$'), '') AS cie10_code
    FROM registry_deaths
), descriptions AS (
    SELECT trim(c0, ' ') AS cie10_code, arg_max(trim(c1, ' '), line_no) AS cie10_nombre
    FROM dictionary_lines
    WHERE source_file = 'causes.csv' AND trim(c1, ' ') <> ''
    GROUP BY ALL
)
SELECT caudef, cie10_code, cie10_nombre, tier, gbd_code, gbd_nombre, gbd_cause_id
FROM codes
LEFT JOIN descriptions USING (cie10_code)
LEFT JOIN build_range_crosswalk ON prefix = cie10_code[:3]
