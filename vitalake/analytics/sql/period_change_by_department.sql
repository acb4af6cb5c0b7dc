-- Uses: staged_registry
SELECT coalesce(translate(dep_ocurrencia, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU'), 'No aplica') AS departamento,
       count(*) FILTER (WHERE anio_ocurrencia <= 2019) AS defunciones_pre,
       count(*) FILTER (WHERE anio_ocurrencia >= 2020) AS defunciones_post,
       defunciones_post - defunciones_pre AS diferencia,
       100 * diferencia / nullif(defunciones_pre, 0) AS variacion_pct
FROM staged_registry
WHERE anio_ocurrencia BETWEEN 2015 AND 2024
GROUP BY 1
