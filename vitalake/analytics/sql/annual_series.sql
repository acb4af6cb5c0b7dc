-- Uses: staged_registry
SELECT make_date(anio_ocurrencia, 1, 1) AS fecha_anio,
       if(anio_ocurrencia <= 2019, 'Pre-COVID', 'COVID/Post') AS pre_post_covid,
       count(*) AS defunciones, anio_ocurrencia BETWEEN 2015 AND 2024 AS in_window
FROM staged_registry
WHERE anio_ocurrencia IS NOT NULL
GROUP BY ALL
