-- Uses: feature_table
WITH counts AS (
    SELECT departamento, causa_capitulo, make_date(anio, mes, 1) AS month, sum(defunciones) AS deaths
    FROM feature_table WHERE anio BETWEEN 2015 AND 2024 AND mes > 0 GROUP BY ALL
), series AS (
    SELECT departamento, causa_capitulo, list(coalesce(deaths, 0)::DOUBLE ORDER BY month) AS y, list(month ORDER BY month) AS months
    FROM (SELECT DISTINCT departamento, causa_capitulo FROM counts)
    CROSS JOIN (SELECT make_date(2015 + step // 12, 1 + step % 12, 1) AS month FROM range(120) AS steps(step))
    LEFT JOIN counts USING (departamento, causa_capitulo, month)
    GROUP BY ALL
), splits AS (
    SELECT departamento, causa_capitulo, months[k + 1] AS fecha_quiebre,
           list_avg(y[1:k]) AS media_antes, list_avg(y[k + 1:120]) AS media_despues,
           1 - (k * list_var_pop(y[1:k]) + (120 - k) * list_var_pop(y[k + 1:120])) / (120 * list_var_pop(y)) AS r2
    FROM series, range(12, 109) AS runs(k)
    WHERE list_min(y) < list_max(y)
), best AS (
    FROM splits QUALIFY r2 >= max(r2) OVER (PARTITION BY departamento, causa_capitulo) - 1e-9
)
SELECT departamento, causa_capitulo, list_sum(y)::BIGINT AS defunciones, fecha_quiebre, media_antes, media_despues, r2
FROM series
LEFT JOIN (SELECT DISTINCT ON (departamento, causa_capitulo) * FROM best ORDER BY fecha_quiebre) USING (departamento, causa_capitulo)
