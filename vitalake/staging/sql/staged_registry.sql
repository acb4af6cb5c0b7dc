-- The staged registry without its id.
-- Uses: decoded_deaths, map_registry_causes
SELECT DISTINCT
       'GTM' AS pais_iso3, dep_registro, mun_registro, mes_registro, anio_registro, dep_ocurrencia,
       mun_ocurrencia, dia_ocurrencia, mes_ocurrencia, mes_ocurrencia_num, anio_ocurrencia,
       fecha_ocurrencia, sexo,
       lower(sexo) IS NOT DISTINCT FROM 'hombre' AS es_masculino,
       lower(sexo) IS NOT DISTINCT FROM 'mujer' AS es_femenino,
       false AS es_total,
       NOT (es_masculino OR es_femenino) AS es_desconocido,
       edad, periodo_edad, es_menor_de_1_anio, id_etario, categoria_etaria, estado_civil,
       escolaridad, nacionalidad, pais_residencia, dep_residencia, mun_residencia,
       cie10_code AS causa_cie10, cie10_code, cie10_nombre, gbd_code, gbd_nombre, gbd_cause_id,
       ocupacion, asistencia_medica, tipo_ocurrencia, anio, source_file, ingestion_ts
FROM decoded_deaths
LEFT JOIN (SELECT DISTINCT * FROM map_registry_causes) USING (caudef)
