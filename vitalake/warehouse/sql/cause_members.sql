-- The numbered causes with their natural key.
-- Uses: staged_registry, staged_estimates, staged_crosstab, staged_indicators, broad_causes
WITH candidates(cie10_code, cie10_nombre, gbd_code, gbd_nombre) AS (
    SELECT cie10_code, cie10_nombre, nullif(gbd_code, 'null'), gbd_nombre FROM staged_registry
    UNION
    SELECT NULL, NULL, nullif(gbd_code, 'null'), gbd_nombre FROM staged_estimates
    UNION
    SELECT cie10_code, cie10_nombre, gbd_code, gbd_nombre FROM staged_crosstab WHERE gbd_code <> 'null'
    UNION
    SELECT cie10_code, cie10_nombre, causa_codigo, causa FROM staged_crosstab
    WHERE coalesce(gbd_code, 'null') = 'null'
    UNION
    SELECT NULL, NULL, broad_code, broad_name FROM broad_causes SEMI JOIN staged_indicators USING (icd10_group)
), best AS (
    SELECT DISTINCT ON (cause_key) coalesce(cie10_code, gbd_code) AS cause_key, *
    FROM candidates
    WHERE cause_key IS NOT NULL
    ORDER BY cie10_code IS NULL, cie10_nombre IS NULL, gbd_nombre IS NULL, cie10_nombre, gbd_code, gbd_nombre
)
SELECT row_number() OVER (ORDER BY cause_key)::INT AS id_causa, * FROM best
