-- Uses: staged_indicators, broad_causes, cause_members, country_members, year_members
SELECT deaths, pct_of_deaths, std_rate, crude_rate, 5 AS id_source, id_geografia,
       coalesce(id_causa, -1) AS id_causa, coalesce(id_tiempo, -1) AS id_tiempo,
       coalesce(list_position(['male', 'female', 'all'], sex), 0) AS id_genero
FROM staged_indicators
JOIN country_members ON pais_iso3 = country_code
LEFT JOIN year_members ON anio = data_year
LEFT JOIN broad_causes USING (icd10_group)
LEFT JOIN cause_members ON cause_key = broad_code
WHERE id_etario = 99
