-- The 36 forecast months of every series, the nation included.
-- Uses: seasonal_fits
WITH fits AS (
    FROM seasonal_fits WHERE purpose = 'forecast'
), series AS (
    SELECT departamento, causa_capitulo, max(sigma) AS sigma, max(r2) AS r2
    FROM (FROM fits UNION ALL BY NAME SELECT '' AS departamento, '' AS causa_capitulo) GROUP BY ALL
), horizon AS (
    SELECT *, (2025 + step // 12)::INT AS anio, (1 + step % 12)::INT AS mes
    FROM (SELECT *, unnest(range(36)) AS step FROM series)
)
SELECT departamento, causa_capitulo, anio, mes,
       round_even(round(in_2020 + slope * (anio - 2020), 6), 0)::BIGINT AS defunciones_pred,
       round(horizon.sigma, 6) AS sigma, horizon.r2
FROM horizon LEFT JOIN fits USING (departamento, causa_capitulo, mes)
