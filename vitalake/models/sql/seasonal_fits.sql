-- The least-squares slope and monthly constants of every series, for either purpose.
-- Uses: monthly_totals
WITH training AS (
    SELECT *, if(anio <= 2019, 'baseline', 'forecast') AS purpose, anio - 2020 AS x
    FROM monthly_totals WHERE anio NOT IN (2020, 2021)
), moments AS (
    SELECT purpose, departamento, causa_capitulo, mes, avg(x) AS mean_x, avg(observado) AS mean_y,
           regr_sxy(observado, x) AS sxy, regr_sxx(observado, x) AS sxx
    FROM training GROUP BY ALL
), lines AS (
    SELECT purpose, departamento, causa_capitulo, mes,
           coalesce(sum(sxy) OVER series / nullif(sum(sxx) OVER series, 0), 0) AS slope,
           mean_y - slope * mean_x AS in_2020
    FROM moments
    WINDOW series AS (PARTITION BY purpose, departamento, causa_capitulo)
), quality AS (
    SELECT purpose, departamento, causa_capitulo, stddev_samp(observado - in_2020 - slope * x) AS sigma,
           1 - avg((observado - in_2020 - slope * x) ** 2) / nullif(var_pop(observado), 0) AS r2
    FROM training NATURAL JOIN lines GROUP BY ALL
)
FROM lines NATURAL JOIN quality
