-- With years counted from the projected one, the projection is the intercept.
-- Uses: feature_table
WITH points AS (
    SELECT anio AS observed, sum(defunciones) AS deaths, unnest([2025, 2026, 2027]) AS projected
    FROM feature_table WHERE anio >= 2015 GROUP BY 1
), windows AS (
    SELECT *, 'pred_all' AS scenario FROM points
    UNION ALL SELECT *, 'pred_pre' FROM points WHERE observed <= 2019
    UNION ALL SELECT *, 'pred_recent' FROM points WHERE observed >= 2022
), projections AS (
    SELECT projected AS anio, scenario,
           round_even(round(regr_intercept(deaths, observed - projected), 6), 0)::BIGINT AS deaths
    FROM windows GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT *, pred_all - pred_pre AS gap
FROM (VALUES (2025), (2026), (2027)) AS horizon(anio)
LEFT JOIN (FROM projections PIVOT (max(deaths) FOR scenario IN ('pred_pre', 'pred_all', 'pred_recent'))) USING (anio)
