-- Uses: staged_registry, age_bands
SELECT if(sexo IN ('Hombre', 'Mujer'), sexo, 'Desconocido') AS sexo_nombre, grupo_edad,
       count(*) FILTER (WHERE anio_ocurrencia <= 2019) AS defunciones_pre,
       count(*) FILTER (WHERE anio_ocurrencia >= 2020) AS defunciones_post,
       defunciones_post - defunciones_pre AS diferencia,
       100 * diferencia / nullif(defunciones_pre, 0) AS variacion_pct
FROM staged_registry JOIN age_bands USING (id_etario)
WHERE anio_ocurrencia BETWEEN 2015 AND 2024
GROUP BY 1, 2
