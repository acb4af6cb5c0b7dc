-- Uses: staged_registry
SELECT coalesce(gbd_nombre, 'No aplica') AS gbd_nombre, count(*) - count(edad) AS sin_edad,
       sum(if(edad < 70 AND anio_ocurrencia <= 2019, 70 - edad, 0))::BIGINT AS anios_perdidos_pre,
       sum(if(edad < 70 AND anio_ocurrencia >= 2020, 70 - edad, 0))::BIGINT AS anios_perdidos_post,
       anios_perdidos_post - anios_perdidos_pre AS diferencia,
       100 * diferencia / nullif(anios_perdidos_pre, 0) AS variacion_pct
FROM staged_registry
WHERE anio_ocurrencia BETWEEN 2015 AND 2024
GROUP BY 1
