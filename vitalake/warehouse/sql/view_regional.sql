-- Uses: staged_estimates
SELECT anio AS anio_ocurrencia, anio <= 2019 AS es_pre_covid, pais_iso3,
       min(pais) OVER (PARTITION BY pais_iso3) AS pais_nombre,
       coalesce(gbd_nombre, 'No aplica') AS gbd_nombre,
       if(sexo IN ('Hombre', 'Mujer', 'Ambos'), sexo, 'Desconocido') AS sexo_nombre,
       metrica, medida, valor, limite_inferior, limite_superior, make_date(anio, 1, 1) AS fecha_anio
FROM staged_estimates
WHERE pais_iso3 IN ('GTM', 'SLV', 'HND', 'NIC', 'CRI', 'PAN', 'BLZ')
QUALIFY metrica = 'Número' AND medida = 'Deaths'
