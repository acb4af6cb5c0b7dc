-- Uses: staged_population, age_bands
SELECT coalesce(data_year, -1) AS anio_ocurrencia, 'GTM' AS pais_iso3,
       if(sex = 'male', 'Hombre', 'Mujer') AS sexo_nombre, grupo_edad, categoria_etaria, population,
       make_date(data_year, 1, 1) AS fecha_anio
FROM staged_population JOIN age_bands USING (id_etario, categoria_etaria)
WHERE country_code = 'GTM' AND sex IN ('male', 'female') AND id_etario <> 99
