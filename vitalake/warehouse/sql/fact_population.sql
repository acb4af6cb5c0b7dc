-- Uses: staged_population, country_members, year_members
SELECT population, 5 AS id_source, coalesce(id_tiempo, -1) AS id_tiempo, id_geografia,
       if(sex = 'male', 1, 2) AS id_genero, id_etario
FROM staged_population
JOIN country_members ON pais_iso3 = country_code
LEFT JOIN year_members ON anio = data_year
WHERE sex IN ('male', 'female') AND id_etario <> 99
