-- Uses: view_population, rate_per_100k
WITH living AS (
    SELECT anio_ocurrencia, sexo_nombre, grupo_edad, sum(population) AS people
    FROM view_population
    WHERE anio_ocurrencia <> -1 AND grupo_edad <> 'No especificada' AND population > 0
    GROUP BY ALL
), standard AS (
    SELECT grupo_edad, sum(people) AS weight FROM living WHERE anio_ocurrencia BETWEEN 2015 AND 2019 GROUP BY 1
), covered AS (
    SELECT DISTINCT anio_ocurrencia, 0 AS at_least FROM rate_per_100k WHERE anio_ocurrencia BETWEEN 2015 AND 2024
), cells AS (
    SELECT anio_ocurrencia, sexo_nombre, people, weight, at_least + coalesce(defunciones, 0) AS deaths
    FROM living
    LEFT JOIN standard USING (grupo_edad)
    LEFT JOIN covered USING (anio_ocurrencia)
    LEFT JOIN rate_per_100k USING (anio_ocurrencia, sexo_nombre, grupo_edad)
)
SELECT anio_ocurrencia, sexo_nombre, count(*) AS bands, sum(deaths)::BIGINT AS defunciones,
       weighted_avg(100000 * deaths / people, people) AS tasa_por_100k,
       if(count(weight) = (SELECT count(*) FROM standard), weighted_avg(100000 * deaths / people, weight), NULL)
           AS tasa_ajustada_por_100k
FROM cells
GROUP BY 1, 2
