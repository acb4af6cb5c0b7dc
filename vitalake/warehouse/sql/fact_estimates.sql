-- Uses: staged_estimates, cause_members, country_members, year_members, dim_estimate_profile
SELECT valor, limite_inferior, limite_superior, id_geografia,
       coalesce(list_position(['Hombre', 'Mujer', 'Ambos'], sexo), 0) AS id_genero,
       coalesce(id_causa, -1) AS id_causa, id_tiempo, 2 AS id_source,
       coalesce(id_ihme_perfil, -1) AS id_ihme_perfil
FROM staged_estimates AS estimates
JOIN country_members USING (pais_iso3)
JOIN year_members USING (anio)
LEFT JOIN dim_estimate_profile USING (medida, metrica)
LEFT JOIN cause_members ON cause_key = estimates.gbd_code
