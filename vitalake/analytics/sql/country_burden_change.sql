-- Uses: view_regional
SELECT pais_iso3, pais_nombre, fsum(valor) AS muertes,
       100 * muertes / nullif((SELECT fsum(valor) FROM view_regional), 0) AS share_pct,
       fsum(if(anio_ocurrencia BETWEEN 2015 AND 2019, valor, 0)) AS muertes_pre,
       fsum(if(anio_ocurrencia BETWEEN 2020 AND 2024, valor, 0)) AS muertes_post,
       muertes_post - muertes_pre AS diferencia,
       100 * diferencia / nullif(muertes_pre, 0) AS variacion_pct
FROM view_regional
GROUP BY 1, 2
