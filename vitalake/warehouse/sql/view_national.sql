-- Uses: staged_annual
SELECT coalesce(counts.anio, rates.anio, -1) AS anio_ocurrencia,
       anio_ocurrencia BETWEEN 0 AND 2019 AS es_pre_covid,
       'GTM' AS pais_iso3, 'Guatemala' AS pais_nombre, counts.defunciones, rates.tasa_por_100k,
       make_date(nullif(anio_ocurrencia, -1), 1, 1) AS fecha_anio
FROM (FROM staged_annual WHERE source_table = 'annual_counts') AS counts
FULL JOIN (FROM staged_annual WHERE source_table = 'annual_rates') AS rates
    ON counts.anio IS NOT DISTINCT FROM rates.anio
