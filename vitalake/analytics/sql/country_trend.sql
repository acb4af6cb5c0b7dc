-- Uses: view_regional
SELECT fecha_anio, pais_iso3, gbd_nombre, pais_nombre, fsum(valor) AS muertes
FROM view_regional
GROUP BY fecha_anio, pais_iso3, pais_nombre, ROLLUP (gbd_nombre)
