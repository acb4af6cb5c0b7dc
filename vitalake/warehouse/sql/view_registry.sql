-- Uses: fact_registry, dim_geography, dim_time, dim_cause, dim_registry_profile, age_bands
SELECT id_geografia, id_tiempo, id_causa, id_etario, id_genero, id_ine_perfil, defuncion,
       pais_iso3, pais_nombre, dep_ocurrencia, mun_ocurrencia, anio_ocurrencia, mes_ocurrencia,
       mes_ocurrencia_num, es_pre_covid, if(es_pre_covid, 'Pre-COVID', 'COVID/Post') AS pre_post_covid,
       cie10_code, cie10_nombre, gbd_code, gbd_nombre, grupo_edad, categoria_etaria,
       ['Desconocido', 'Hombre', 'Mujer'][id_genero + 1] AS sexo_nombre,
       estado_civil, escolaridad, asistencia_medica,
       make_date(nullif(anio_ocurrencia, -1), 1, 1) AS fecha_anio,
       make_date(anio_ocurrencia, nullif(mes_ocurrencia_num, 0), 1) AS fecha_mes
FROM fact_registry
JOIN dim_geography USING (id_geografia)
JOIN dim_time USING (id_tiempo)
JOIN dim_cause USING (id_causa)
JOIN dim_registry_profile USING (id_ine_perfil)
JOIN age_bands USING (id_etario)
