-- The staged cross-tabs without their id.
-- Uses: unpivot_bands, age_bands
WITH distinct_rows AS (
    SELECT DISTINCT * REPLACE (if(codigo IN ('-', '..', 'Ignorado', 'ignorado', 'IGNORADO'), NULL, codigo) AS codigo)
    FROM unpivot_bands
), coded AS (
    SELECT *, nullif(regexp_extract(trim(codigo, ' '), '^[A-Z0-9][A-Z0-9 .-]*( y [A-Z0-9][A-Z0-9 .-]*)?$'), '') AS code
    FROM distinct_rows
)
SELECT 'Panamá' AS pais, 'PAN' AS pais_iso3, sexo,
       sexo = 'Hombres' AS es_masculino, sexo = 'Mujeres' AS es_femenino,
       false AS es_total, false AS es_desconocido,
       grupo_edad, id_etario, categoria_etaria, code AS causa_codigo, causa,
       nullif(regexp_extract(upper(trim(cie10, ' ')), '^[A-Z]\d\d[0-9A-Z]?$'), '') AS cie10_code,
       causa AS cie10_nombre, short_list.gbd_code, gbd_nombre, gbd_cause_id,
       if(regexp_full_match(code, '\d{3}-\d{3}') OR code IN ('095', 'U00-12', 'U00-U85'), 'grupo', 'simple') AS nivel,
       anio, if(defunciones >= 0, defunciones, NULL) AS defunciones, source_file,
       sha256(concat_ws('||', coalesce(anio::TEXT, '∅'), coalesce(code, '∅'), sexo, grupo_edad)) AS record_hash,
       ingestion_ts
FROM coded
JOIN age_bands USING (id_etario, grupo_edad)
LEFT JOIN short_list ON short_list.causa_codigo = trim(codigo, ' ')
LEFT JOIN cause_groups USING (gbd_nombre)
