-- Uses: staged_crosstab, cause_members, country_members, year_members
SELECT id_etario, coalesce(id_causa, -1) AS id_causa, if(sexo = 'Hombres', 1, 2) AS id_genero,
       4 AS id_source, coalesce(id_tiempo, -1) AS id_tiempo, id_geografia,
       sum(defunciones)::BIGINT AS defunciones
FROM staged_crosstab AS deaths
JOIN country_members USING (pais_iso3)
LEFT JOIN year_members USING (anio)
LEFT JOIN cause_members ON cause_key = coalesce(deaths.cie10_code, nullif(deaths.gbd_code, 'null'), causa_codigo)
GROUP BY ALL
