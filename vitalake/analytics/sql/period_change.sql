-- Uses: staged_registry
SELECT count(*) FILTER (WHERE anio_ocurrencia BETWEEN 2015 AND 2019) AS defunciones_pre,
       count(*) FILTER (WHERE anio_ocurrencia BETWEEN 2020 AND 2024) AS defunciones_post,
       defunciones_post - defunciones_pre AS diferencia,
       100 * diferencia / nullif(defunciones_pre, 0) AS variacion_pct
FROM staged_registry
