-- Uses: staged_registry
WITH areas AS (
    SELECT area_id, data_year AS anio, population, ingestion_ts,
           translate(trim(regexp_replace(department, '[ \t\n\v\f\r\x{A0}\x{FEFF}]+', ' ', 'g'), ' '), 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')
               AS departamento
    FROM department_population
    WHERE departamento <> '' AND population BETWEEN 0 AND 1e9
), counted AS (
    SELECT DISTINCT ON (area_id, anio) * FROM areas ORDER BY ingestion_ts DESC, population DESC, departamento
), dead AS (
    SELECT anio_ocurrencia AS anio, translate(dep_ocurrencia, 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU') AS departamento, count(*) AS deaths
    FROM staged_registry WHERE anio_ocurrencia BETWEEN 2015 AND 2024 AND dep_ocurrencia IS NOT NULL GROUP BY 1, 2
), rates AS (
    SELECT anio, departamento, coalesce(deaths, 0) AS defunciones, population,
           100000 * defunciones / nullif(population, 0) AS tasa_por_100k
    FROM dead
    FULL JOIN (SELECT anio, departamento, sum(population)::BIGINT AS population FROM counted GROUP BY ALL) USING (anio, departamento)
    WHERE anio IN (SELECT anio FROM dead)
)
SELECT *, if(tasa_por_100k IS NULL, NULL,
             row_number() OVER (PARTITION BY anio ORDER BY tasa_por_100k DESC NULLS LAST, departamento))::INT AS posicion
FROM rates
