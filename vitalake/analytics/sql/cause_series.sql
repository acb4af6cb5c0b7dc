-- Uses: staged_registry
WITH counts AS (
    SELECT make_date(anio_ocurrencia, 1, 1) AS fecha_anio, coalesce(gbd_nombre, 'No aplica') AS gbd_nombre, count(*) AS deaths
    FROM staged_registry WHERE anio_ocurrencia BETWEEN 2015 AND 2024 GROUP BY 1, 2
)
SELECT fecha_anio, gbd_nombre, coalesce(deaths, 0) AS defunciones, 100 * defunciones / year_deaths AS share_pct,
       row_number() OVER (PARTITION BY fecha_anio ORDER BY defunciones DESC, gbd_nombre)::INT AS posicion
FROM (SELECT fecha_anio, sum(deaths) AS year_deaths FROM counts GROUP BY 1)
CROSS JOIN (SELECT DISTINCT gbd_nombre FROM counts)
LEFT JOIN counts USING (fecha_anio, gbd_nombre)
