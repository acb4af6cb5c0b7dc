-- Uses: staged_registry
SELECT make_date(anio_ocurrencia, mes_ocurrencia_num, 1) AS fecha_mes,
       if(anio_ocurrencia <= 2019, 'Pre-COVID', 'COVID/Post') AS pre_post_covid,
       count(*) AS defunciones
FROM staged_registry
WHERE anio_ocurrencia BETWEEN 2015 AND 2024 AND mes_ocurrencia_num IS NOT NULL
GROUP BY ALL
