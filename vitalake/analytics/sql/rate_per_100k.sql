-- Uses: staged_registry, age_bands, view_population
SELECT *, 100000 * defunciones / nullif(population, 0) AS tasa_por_100k
FROM (
    SELECT anio_ocurrencia, if(sexo IN ('Hombre', 'Mujer'), sexo, 'Desconocido') AS sexo_nombre,
           grupo_edad, count(*) AS defunciones
    FROM staged_registry JOIN age_bands USING (id_etario)
    WHERE anio_ocurrencia IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT anio_ocurrencia, sexo_nombre, grupo_edad, sum(population) AS population
    FROM view_population GROUP BY ALL
) USING (anio_ocurrencia, sexo_nombre, grupo_edad)
