-- Uses: excess_over_baseline
WITH years AS (
    SELECT anio, sum(observado)::BIGINT AS observado, round(sum(esperado), 1) AS esperado,
           round(sum(exceso), 1) AS exceso
    FROM excess_over_baseline GROUP BY 1
), by_month AS (
    FROM (SELECT anio, printf('exceso_%02d', mes) AS heading, exceso FROM excess_over_baseline)
    PIVOT (max(exceso) FOR heading IN (
        'exceso_01', 'exceso_02', 'exceso_03', 'exceso_04', 'exceso_05', 'exceso_06',
        'exceso_07', 'exceso_08', 'exceso_09', 'exceso_10', 'exceso_11', 'exceso_12'))
)
SELECT *, (SELECT round(sum(exceso), 1) FROM excess_over_baseline WHERE anio >= 2020) AS exceso_post,
       anio IN (SELECT anio FROM years WHERE exceso IS NOT NULL ORDER BY exceso DESC, anio LIMIT 1) AS es_pico
FROM years JOIN by_month USING (anio)
