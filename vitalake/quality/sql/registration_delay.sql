-- Uses: staged_registry
WITH counts AS (
    SELECT anio_ocurrencia, if(anio_registro >= anio_ocurrencia, anio_registro - anio_ocurrencia, NULL) AS delay_years,
           count(*) AS defunciones
    FROM staged_registry WHERE anio_ocurrencia IS NOT NULL GROUP BY 1, 2
)
SELECT counts.*,
       100 * sum(same_year.defunciones) FILTER (WHERE same_year.delay_years <= counts.delay_years)
           / sum(same_year.defunciones) AS registered_pct
FROM counts JOIN counts AS same_year USING (anio_ocurrencia)
GROUP BY ALL
