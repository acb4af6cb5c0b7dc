-- Uses: feature_table
WITH members AS (
    SELECT anio, mes, defunciones,
           unnest(['Total',
                   CASE WHEN grupo_edad IN ('Niñez', 'Juventud', 'Adultez') THEN '<65 años' WHEN grupo_edad = 'Vejez' THEN '>65 años' END,
                   CASE sexo WHEN 'Hombre' THEN 'Hombres' WHEN 'Mujer' THEN 'Mujeres' END]) AS grupo
    FROM feature_table WHERE anio >= 2015 AND mes > 0
), totals AS (
    SELECT grupo, anio, mes, sum(defunciones) AS deaths FROM members WHERE grupo IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT grupo, mes, avg(anio) AS mean_year, avg(deaths) AS mean_deaths,
           coalesce(sum(regr_sxy(deaths, anio)) OVER own / nullif(sum(regr_sxx(deaths, anio)) OVER own, 0), 0) AS slope
    FROM totals WHERE anio <= 2019 GROUP BY 1, 2
    WINDOW own AS (PARTITION BY grupo)
), months AS (
    SELECT grupo, anio, deaths, round_even(round(1e6 * (mean_deaths + slope * (anio - mean_year))) / 1e5, 0) / 10 AS expected
    FROM totals LEFT JOIN lines USING (grupo, mes)
)
SELECT grupo, anio, sum(deaths)::BIGINT AS observado, round(fsum(expected), 1) AS esperado,
       round(fsum(deaths - expected), 1) AS exceso, if(esperado > 0, 100 * exceso / esperado, NULL) AS exceso_pct
FROM months
GROUP BY 1, 2
