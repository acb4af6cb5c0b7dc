-- Uses: staged_registry
WITH keys AS (
    SELECT coalesce(anio <= 2019, false) AS is_known, unnest(['cause', 'geography', 'time']) AS key_name,
           unnest([cie10_code, dep_ocurrencia || chr(10) || mun_ocurrencia,
                   anio_ocurrencia || '-' || mes_ocurrencia_num]) AS key_value
    FROM staged_registry
), checked AS (
    SELECT key_name, key_value, members.is_known IS NULL AS is_orphan
    FROM (FROM keys WHERE NOT is_known)
    LEFT JOIN (SELECT DISTINCT * FROM keys WHERE is_known) AS members USING (key_name, key_value)
)
SELECT key_name, count(is_orphan) AS checked_rows, count(is_orphan) - count(key_value) AS null_rows,
       count(*) FILTER (WHERE is_orphan) AS orphan_rows,
       count(DISTINCT key_value) FILTER (WHERE is_orphan) AS orphan_values, orphan_rows = 0 AS passed
FROM (VALUES ('cause'), ('geography'), ('time')) AS every_key(key_name) LEFT JOIN checked USING (key_name)
GROUP BY 1
