-- Uses: staged_registry
SELECT anio_ocurrencia, count(*) AS defunciones, count(*) - count(DISTINCT deaths) AS resent,
       100 * resent / defunciones AS resent_pct
FROM (SELECT * EXCLUDE (anio, source_file, ingestion_ts) FROM staged_registry) AS deaths
GROUP BY 1
