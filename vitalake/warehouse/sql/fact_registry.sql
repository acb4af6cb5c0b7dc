-- Uses: profiled_deaths, dim_geography, dim_time, cause_members, dim_registry_profile
SELECT count(*) AS defuncion, id_geografia, coalesce(id_tiempo, -1) AS id_tiempo, 1 AS id_source,
       coalesce(id_causa, -1) AS id_causa, id_etario,
       CASE sexo WHEN 'Hombre' THEN 1 WHEN 'Mujer' THEN 2 ELSE 0 END AS id_genero, id_ine_perfil
FROM profiled_deaths AS deaths
JOIN dim_registry_profile USING (estado_civil, escolaridad, asistencia_medica, tipo_ocurrencia)
JOIN dim_geography AS places ON places.pais_iso3 = 'GTM'
    AND places.dep_ocurrencia = coalesce(deaths.dep_ocurrencia, 'No aplica')
    AND places.mun_ocurrencia = coalesce(deaths.mun_ocurrencia, 'No aplica')
LEFT JOIN dim_time AS times ON times.anio_ocurrencia = deaths.anio_ocurrencia
    AND times.mes_ocurrencia_num = coalesce(deaths.mes_ocurrencia_num, 0)
LEFT JOIN cause_members ON cause_key = deaths.cie10_code
GROUP BY ALL
